"""Operators on small hand-made inputs, following the warehouse's worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokehouse.functions.calendar import persian_columns
from spokehouse.operators import facts, graph, integrity, scd
from spokehouse.operators.keys import assign_keys
from spokehouse.plans import checks
from spokehouse.schemas import WAREHOUSE_SCHEMAS

D1, D2, D3 = dt.date(2016, 1, 1), dt.date(2016, 1, 2), dt.date(2016, 1, 3)
PRODUCT_SRC = ("product_id long, product_name string, brand_id long, brand_name string, "
               "category_id long, category_name string, model_year smallint, "
               "list_price decimal(10,2)")


def _products(spark, rows):
    return spark.createDataFrame(
        [(pid, name, 1, "b", 1, "c", 2016, Decimal(price)) for pid, name, price in rows],
        PRODUCT_SRC)


def test_scd2_versions_and_returning_product(spark):
    dim = spark.createDataFrame([], WAREHOUSE_SCHEMAS["dim_product"])
    day1 = _products(spark, [(10, "a", "5.00"), (20, "old", "7.00"), (30, "x", "9.00")])
    dim = scd.scd2(dim, day1, "product_id", ["list_price"], "product_code", D1,
                   source_key="product_src_id").checkpoint()
    day2 = _products(spark, [(5, "n", "1.00"), (10, "a", "6.00"), (20, "new", "7.00")])
    dim = scd.scd2(dim, day2, "product_id", ["list_price"], "product_code", D2,
                   source_key="product_src_id").checkpoint()
    got = sorted((r.product_code, r.product_src_id, r.product_name, str(r.list_price),
                  r.start_date, r.finish_date, r.current_flag) for r in dim.collect())
    assert got == [
        (1, 10, "a", "5.00", D1, D2, False),
        (2, 20, "old", "7.00", D1, None, True),
        (3, 30, "x", "9.00", D1, D2, False),
        (4, 5, "n", "1.00", D2, None, True),
        (5, 10, "a", "6.00", D2, None, True),
    ]
    day3 = _products(spark, [(5, "n", "1.00"), (10, "a", "6.00"), (20, "new", "7.00"),
                             (30, "x", "9.00")])
    default = scd.scd2(dim, day3, "product_id", ["list_price"], "product_code", D3,
                       source_key="product_src_id")
    assert default.where("product_src_id = 30 and current_flag").first().product_code == 6
    legacy = scd.scd2(dim, day3, "product_id", ["list_price"], "product_code", D3,
                      source_key="product_src_id", reopen_returning=False)
    assert legacy.where("product_src_id = 30 and current_flag").count() == 0


def test_scd3_phone_history(spark):
    schema = WAREHOUSE_SCHEMAS["dim_staff"]
    dim = spark.createDataFrame([], schema)

    def src(phone):
        return spark.createDataFrame(
            [(1, "f", "l", "e", 1, 1, None, None, None, None, None, phone)], schema)

    history = []
    for day, phone in [(D1, "A"), (D2, "B"), (D3, "C")]:
        dim = scd.scd3(dim, src(phone), "staff_id", "current_phone", "original_phone",
                       "current_phone", "effective_date", day).checkpoint()
        r = dim.first()
        history.append((r.original_phone, r.effective_date, r.current_phone))
    assert history == [(None, D1, "A"), ("A", D2, "B"), ("B", D3, "C")]
    gone = spark.createDataFrame([], schema)
    first = scd.scd3(spark.createDataFrame([], schema), src("A"), "staff_id", "current_phone",
                     "original_phone", "current_phone", "effective_date", D1).checkpoint()
    kept = scd.scd3(first, gone, "staff_id", "current_phone", "original_phone",
                    "current_phone", "effective_date", D2).first()
    assert (kept.original_phone, kept.effective_date, kept.current_phone) == (None, D1, "A")
    lost = scd.scd3(first, gone, "staff_id", "current_phone", "original_phone",
                    "current_phone", "effective_date", D2, absent_means_null=True).first()
    assert (lost.original_phone, lost.effective_date, lost.current_phone) == ("A", D2, None)


def test_scd1_overwrites_with_null_and_freezes_names(spark):
    schema = "id long, name string, phone string"
    dim = spark.createDataFrame([(1, "Ann", "555"), (2, "Bo", "777")], schema)
    src = spark.createDataFrame([(1, "Anna", None), (3, "Cy", "999")], schema)
    got = sorted(tuple(r) for r in scd.scd1(dim, src, "id", ["phone"]).collect())
    assert got == [(1, "Ann", None), (2, "Bo", "777"), (3, "Cy", "999")]


def test_scd0_never_changes_a_stored_row(spark):
    schema = "id long, amount long"
    dim = spark.createDataFrame([(1, 10)], schema)
    src = spark.createDataFrame([(1, 20), (2, 5)], schema)
    assert sorted(tuple(r) for r in scd.scd0(dim, src, "id").collect()) == [(1, 10), (2, 5)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, partitions):
    ids = spark.range(0, 5000, 7).repartition(partitions).withColumnRenamed("id", "k")
    keyed = assign_keys(ids, 100, "k", "key", rows_per_bucket=97)
    got = [(r.k, r.key) for r in keyed.orderBy("k").collect()]
    assert [k for _, k in got] == list(range(101, 101 + len(got)))


def test_order_fact_amounts_round_each_line(spark):
    orders = spark.createDataFrame([(1, D1), (2, D1)], "order_id long, order_date date")
    lines = spark.createDataFrame(
        [(1, 10, 1, Decimal("10.05"), Decimal("0.10")), (1, 20, 2, Decimal("100.00"), Decimal("0.20"))],
        "order_id long, product_id long, quantity int, list_price decimal(10,2), discount decimal(4,2)")
    got = sorted((r.order_id, r.product_id, r.item_income_without_discount, r.discount_amount,
                  r.sale_income_with_discount)
                 for r in facts.order_lines_fact(orders, lines).collect())
    assert got == [(1, 10, Decimal("10.05"), Decimal("1.01"), Decimal("9.05")),
                   (1, 20, Decimal("200.00"), Decimal("40.00"), Decimal("160.00")),
                   (2, None, None, None, None)]


def test_staff_rate_default_and_legacy(spark):
    prior = spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_staff_sale_accumulative"])
    parts = spark.createDataFrame(
        [(2, Decimal("169.05"), 3, 3, Decimal("0.30"), 2, Decimal("0.15")),
         (2, Decimal("76.14"), 4, 2, Decimal("0.10"), 2, Decimal("0.05"))],
        "staff_id long, sale decimal(20,2), units long, rows long, discount_sum decimal(38,2), "
        "discount_count long, rate decimal(4,2)")
    default = facts.accumulate_staff(prior, parts).first()
    assert (default.total_sale, default.total_sold_item_count,
            default.total_registered_order_count, default.avg_discount_rate) == (
        Decimal("245.19"), 7, 5, Decimal("0.10"))
    legacy = facts.accumulate_staff(prior, parts, legacy_rate=True).first()
    assert legacy.avg_discount_rate == Decimal("0.06")


def test_periodic_snapshot_fills_quiet_days_with_zero(spark):
    levels = spark.createDataFrame([(1, 1, 5), (1, 2, 0)], "store_id long, product_code long, stock int")
    flows = spark.createDataFrame([(1, 1, D1, 1), (1, 2, D1, 2), (1, 1, D2, 3)],
                                  "store_id long, product_code long, date date, quantity int")
    snap = facts.periodic_snapshot(levels, flows, ["store_id", "product_code"], D1, D3,
                                   {"units": F.sum("quantity").cast("long")},
                                   {"units": F.lit(0).cast("long")})
    got = sorted((r.product_code, r.date, r.stock, r.units) for r in snap.collect())
    assert got == [(1, D1, 5, 1), (1, D2, 5, 3), (2, D1, 0, 2), (2, D2, 0, 0)]
    assert facts.periodic_snapshot(levels, flows, ["store_id", "product_code"], D2, D2,
                                   {"units": F.sum("quantity")}, {"units": F.lit(0)}).count() == 0


def test_periodic_snapshot_names_months_and_uses_all_cores(spark):
    levels = spark.range(12_000).select(F.lit(1).alias("store_id"), F.col("id").alias("product_code"))
    flows = spark.createDataFrame([(1, 5, dt.date(2019, 2, 1), 4)], "store_id int, product_code long, date date, quantity int")
    snap = facts.periodic_snapshot(levels, flows, ["store_id", "product_code"], dt.date(2019, 1, 15), dt.date(2019, 2, 20),
                                   {"units": F.sum("quantity")}, {"units": F.lit(0)}, month_col="month")
    assert snap.where("month = date_format(date, 'yyyy-MM')").count() == 12_000 * 36
    assert [tuple(r) for r in snap.where("units > 0").select("product_code", "month", "units").collect()] == [(5, "2019-02", 4)]
    assert snap.select(F.spark_partition_id()).distinct().count() == 4


def test_folded_snapshot_keeps_months_and_gives_the_same_days(spark):
    levels = spark.createDataFrame([(1, 1, 5), (1, None, 7), (1, None, 7)], "store_id long, product_code long, stock int")
    flows = spark.createDataFrame([(1, 1, dt.date(2019, 2, 1), 4), (1, 1, dt.date(2019, 1, 2), 9)],
                                  "store_id long, product_code long, date date, quantity int")
    args = (levels, flows, ["store_id", "product_code"], dt.date(2019, 1, 15), dt.date(2019, 2, 20),
            {"units": F.sum("quantity")}, {"units": F.lit(0)})
    folded = facts.periodic_snapshot(*args, month_col="month", folded=True)
    assert folded.count() == 3 * 2
    days = facts.unfold_days(folded, {"units": F.lit(0)})
    daily = facts.periodic_snapshot(*args, month_col="month")
    assert days.count() == 3 * 36 and days.select(daily.columns).exceptAll(daily).count() == 0
    none = facts.periodic_snapshot(*args[:3], args[3], args[3], *args[5:], folded=True)
    assert facts.unfold_days(none, {"units": F.lit(0)}).count() == 0


@pytest.mark.parametrize("day,expected", [
    ("2016-01-01", "1394/10/11"), ("2016-03-19", "1394/12/29"), ("2016-03-20", "1395/01/01"),
    ("2016-09-21", "1395/06/31"), ("2016-09-22", "1395/07/01"), ("2017-03-20", "1395/12/30")])
def test_persian_calendar_anchors(spark, day, expected):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    row = df.select(persian_columns(F.col("d"))["PersianFullDateAlternateKey"].alias("p")).first()
    assert row.p == expected


def test_chain_walk_finds_breaks_and_cycles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)]
    nodes = spark.createDataFrame(rows, "id long, parent long")
    got = {r.id: (r.depth, r.top, r.status) for r in graph.chain_walk(nodes, "id", "parent").collect()}
    assert got[1] == (0, 1, "ok") and got[3] == (2, 1, "ok")
    assert got[4] == (0, 4, "broken")
    assert got[5] == (None, None, "cycle") and got[7] == (None, None, "cycle")


def test_chain_walk_long_chain_matches_brute_force(spark):
    n = 300
    nodes = spark.createDataFrame([(i, i - 1 if i > 0 else None) for i in range(n)],
                                  "id long, parent long")
    got = {r.id: r.depth for r in graph.chain_walk(nodes, "id", "parent").collect()}
    assert got == {i: i for i in range(n)}


def test_connected_components_are_transitive(spark):
    # Made-up contact tokens shared between customer ids.
    rows = [(1, "e:a"), (2, "e:a"), (2, "p:1"), (3, "p:1"), (4, "e:b"), (5, None)]
    comp = graph.connected_components(spark.createDataFrame(rows, "id long, token string"),
                                      "id", "token")
    got = {r.id: r.component for r in comp.collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_cascade_delete_rejects_surviving_reference(spark):
    parents = spark.createDataFrame([(1,), (2,)], "pid long")
    kids = spark.createDataFrame([(10, 1), (11, 2)], "kid long, pid long")
    notes = spark.createDataFrame([(100, 1)], "nid long, pid long")
    tables = {"parents": parents, "kids": kids, "notes": notes}
    keys = {"parents": ["pid"], "kids": ["kid"], "notes": ["nid"]}
    edges = [("kids", "pid", "parents", "pid", True), ("notes", "pid", "parents", "pid", False)]
    doomed = spark.createDataFrame([(2,)], "pid long")
    removed, blocking = integrity.cascade_delete(tables, keys, edges, "parents", doomed)
    assert removed["kids"].count() == 1 and blocking.count() == 0
    removed, blocking = integrity.cascade_delete(tables, keys, edges, "parents",
                                                 spark.createDataFrame([(1,)], "pid long"))
    assert blocking.count() == 1


def test_conform_fills_only_omitted_columns(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("discount", T.DecimalType(4, 2))])
    given = spark.createDataFrame([(1, None)], "a long, discount decimal(4,2)")
    assert integrity.conform(given, schema, {"discount": 0}).first().discount is None
    omitted = given.drop("discount")
    assert integrity.conform(omitted, schema, {"discount": 0}).first().discount == Decimal("0.00")


def test_numbers_beyond_their_type_are_found(spark):
    from spokehouse.operators.integrity import number_problem
    from pyspark.sql import types as T

    cases = [("2147483647", "int", None), ("2147483648", "int", "too_large"), ("-2147483648", "int", None),
             ("-2147483649", "int", "too_small"), ("99.99", "decimal(4,2)", None), ("100", "decimal(4,2)", "too_large"),
             ("-99.991", "decimal(4,2)", "too_small"), (None, "int", None), ("abc", "int", "not_a_number"),
             ("9" * 60, "decimal(10,2)", "too_large"), ("-" + "9" * 60, "int", "too_small")]
    for text, kind, expected in cases:
        found = spark.createDataFrame([(text,)], "v string").select(number_problem(F.col("v"), T._parse_datatype_string(kind)))
        assert found.first()[0] == expected, (text, kind)


def test_delete_along_keys_that_form_a_loop_ends(spark):
    from spokehouse.operators.integrity import cascade_delete

    people = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, 4), (5, 9)], "id long, boss long")
    removed, blocking = cascade_delete({"people": people, "other": people.limit(0)}, {"people": ["id"], "other": ["id"]},
                                       [("people", "boss", "people", "id", True), ("other", "boss", "people", "id", False)],
                                       "people", spark.createDataFrame([(1,)], "id long"))
    assert {row["id"] for row in removed["people"].collect()} == {1, 2, 3} and blocking.count() == 0


def test_equal_rows_are_matched_with_one_shuffle(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k long, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (3, None)], "k long, v string")
    found = checks.matched_rows(a, b)
    assert sorted(row["n"] for row in found.collect()) == [0, 0, 1, 1]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
