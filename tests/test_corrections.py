"""Corrections of a loaded warehouse: late rows, erased customers and replaced copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokehouse.plans import corrections
from spokehouse.plans.replays import load_all, open_warehouse
from spokehouse.plans.warehouse import STAGED_SOURCES, WAREHOUSE_TABLES, StopLoad, staged_name
from spokehouse.sources.tables import LOAD_DATES
from tests.conftest import duck, rows_of, sql_rows

TABLES = WAREHOUSE_TABLES + [staged_name(name) for name in STAGED_SOURCES]


def contents(wh):
    return {table: rows_of(wh.table(table)) for table in TABLES}


@pytest.fixture(scope="module")
def corrected(spark, odd):
    wh = load_all(open_warehouse(spark, odd, "t-backfill"))
    before = rows_of(wh.table("fact_order_transactional"))
    corrections.backfill(wh)
    return wh, before


def test_backfill_gives_what_complete_sources_state(corrected, odd):
    wh, before = corrected
    facts = corrections.monthly_facts(wh).select("table_name", "month", "rows", "amount")
    assert rows_of(facts) == sql_rows(odd, corrections.COMPLETE_FACTS_SQL, ["table_name", "month", "rows_after", "amount_after"])
    columns = ["staff_id", "total_sale", "total_sold_item_count", "total_registered_order_count"]
    assert rows_of(wh.table("fact_staff_sale_accumulative"), columns) == sql_rows(odd, corrections.COMPLETE_STAFF_TOTALS_SQL, columns)
    # Rows that were right are still there, with their product codes.
    after = rows_of(wh.table("fact_order_transactional"))
    assert len(set(before) & set(after)) > 0.9 * len(set(before)) and len(after) > len(before)


def test_backfilled_snapshot_counts_every_sale(corrected, odd):
    wh, _ = corrected
    con = duck(odd)
    products = wh.table("dim_product").select("product_code", F.col("product_src_id").alias("product_id"))
    con.register("snapshot", wh.table("fact_product_daily").join(products, "product_code").toArrow())
    wrong = con.sql("""
        WITH o AS (SELECT * FROM store_orders WHERE recorded_at < '2020-01-01'
                   QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) = 1),
        l AS (SELECT DISTINCT * FROM order_items WHERE recorded_at < '2020-01-01'),
        s AS (SELECT store_id, product_id, order_date AS date, sum(quantity) AS n,
                     coalesce(round(sum(list_price * quantity * (1 - discount)), 2), 0) AS income
              FROM o JOIN l USING (order_id) GROUP BY ALL)
        SELECT count(*), count(*) FILTER (sale_count <> coalesce(n, 0) OR sale_income <> coalesce(income, 0))
        FROM snapshot LEFT JOIN s USING (store_id, product_id, date)""").fetchall()[0]
    assert wrong[0] > 0 and wrong[1] == 0


def test_second_backfill_and_next_load_change_nothing(corrected):
    wh, _ = corrected
    held = contents(wh)
    corrections.backfill(wh)
    assert contents(wh) == held
    wh.refresh(LOAD_DATES[-1])
    assert contents(wh) == held
    wh.store.clean_up()
    assert contents(wh) == held
    assert all(wh.store.rows_stored(t).first()[0] == len(held[t]) for t in TABLES)
    finished = wh.logs().where("table_name = 'warehouse_backfill'").groupBy("status").count().collect()
    assert {tuple(row) for row in finished} == {(2, 2), (3, 2)}


def test_clean_up_after_a_stopped_load(spark, odd):
    plain = load_all(open_warehouse(spark, odd, "t-plain"), LOAD_DATES[:3])
    wh = load_all(open_warehouse(spark, odd, "t-clean"), LOAD_DATES[:2])
    wh.stop_after = "fact_product_daily"
    with pytest.raises(StopLoad):
        wh.refresh(LOAD_DATES[2])
    wh.stop_after, logged = None, wh.logs().count()
    with wh.store.reading():
        held = wh.table("dim_customer")
        assert not any("/dim_customer/" + wh.store.generation("dim_customer") in path for path in wh.store.clean_up())
        assert held.count() > 0
    wh.store.clean_up()
    assert wh.store.clean_up() == [] and wh.logs().count() == logged
    wh.refresh(LOAD_DATES[2])
    assert contents(wh) == contents(plain)
    wh.store.clean_up()
    assert all(wh.store.rows_stored(t).first()[0] == wh.table(t).count() for t in TABLES)


def test_erased_customers_do_not_come_back(spark, odd):
    wh = load_all(open_warehouse(spark, odd, "t-erase", loaders=["dim_customer"], staged_sources=["customers", "customer_services"]))
    before = {row["customer_id"]: row for row in wh.table("dim_customer").collect()}
    last = wh.source("customers").where(F.col("extracted_on") == F.lit(dt.date(2020, 1, 1)))
    there = {row[0] for row in last.select("customer_id").collect()}
    corrections.erase_customers(wh)

    def check():
        after = {row["customer_id"]: row for row in wh.table("dim_customer").collect()}
        assert set(after) == set(before)
        assert all(row == before[i] if i in there else set(row[1:]) == {None} for i, row in after.items())
        described = wh.table(staged_name("customer_services")).where("description IS NOT NULL").select("customer_id")
        assert not {row[0] for row in described.collect()} & (set(before) - there)

    check()
    assert set(before) - there == {row[0] for row in wh.table("erased_customers").select("customer_id").collect()}
    wh.refresh(LOAD_DATES[-1])
    check()
    files = spark.read.option("recursiveFileLookup", "true").schema("customer_id long, email string")
    kept = files.parquet(f"{wh.store.root}/dim_customer").where("email IS NOT NULL").select("customer_id")
    assert {row[0] for row in kept.collect()} <= there

    # A customer who comes back is filled anew.
    back = min(set(before) - there)
    old = wh.source
    later = old("customers").where(F.col("customer_id") == back).limit(1).withColumn("extracted_on", F.lit(dt.date(2020, 5, 1)))
    both = old("customers").where(F.col("extracted_on") == F.lit(dt.date(2020, 1, 1))).withColumn(
        "extracted_on", F.lit(dt.date(2020, 5, 1))).unionByName(later)
    wh.source = lambda name: both if name == "customers" else old(name)
    wh.refresh(dt.date(2020, 5, 1))
    assert wh.table("dim_customer").where(F.col("customer_id") == back).first()["first_name"] is not None
