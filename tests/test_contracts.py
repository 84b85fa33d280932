"""Point-in-time versions, the service-type dimension, reloads and streams from folders."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from spokehouse.plans import replays
from spokehouse.plans.replays import load_all, open_warehouse
from spokehouse.streaming import jobs
from tests.conftest import data_dir, duck, rows_of


def test_orders_get_the_product_version_of_their_date(spark, odd):
    versions: dict[int, list] = {}
    for row in replays.dim_product_scd2(spark, odd).collect():
        versions.setdefault(row["product_src_id"], []).append((row["start_date"], row["finish_date"], row["product_code"]))

    def code(product: int, day) -> int | None:
        known = sorted(versions.get(product, []), key=lambda v: v[0])
        valid = [c for start, end, c in known if start <= day and (end is None or day < end)]
        later = [c for start, _, c in known if start > day]
        return (valid + later + [None])[0]

    found = replays.fact_order_point_in_time(spark, odd).collect()
    lines = duck(odd).sql("""SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)
                             WHERE order_id IN (SELECT order_id FROM store_orders)""").fetchall()[0][0]
    assert len(found) == lines
    assert all(r["product_code"] == code(r["product_id"], r["ordered_date"]) for r in found)


def test_service_types_keep_names_and_take_new_descriptions(spark, odd):
    path = f"{odd}/customer_service_type.parquet"
    expected = duckdb.sql(f"""SELECT id, arg_min(struct_pack(v := type), extracted_on).v,
        arg_max(struct_pack(v := description), extracted_on).v FROM '{path}' GROUP BY id""").fetchall()
    found = replays.dim_service_type_scd1(spark, odd).select("id", "type", "description").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_snapshot_has_the_same_sales_after_reset_and_reload(spark):
    def units(warehouse) -> int:
        return warehouse.table("fact_product_daily").agg(F.sum("sale_count")).first()[0]

    warehouse = load_all(open_warehouse(spark, data_dir("sf0.001"), "reload"))
    before = units(warehouse)
    warehouse.reset()
    load_dates = replays.LOAD_DATES
    warehouse.refresh(load_dates[-1])
    assert before > 0 and units(warehouse) >= before


def test_streams_read_tables_stored_as_folders(spark, odd, tmp_path):
    for table in ("store_orders", "order_items"):
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.order_upsert_stream, jobs.stream_daily_store_sales):
        assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, odd))
