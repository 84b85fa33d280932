"""Stored loads: reruns, restarts after a stop, reset, and the audit log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.plans import replays
from spokehouse.plans.warehouse import WAREHOUSE_TABLES, StopLoad
from spokehouse.session import new_run_folder
from spokehouse.sources.store import TableStore
from spokehouse.sources.tables import LOAD_DATES
from tests.conftest import data_dir, rows_of

LAST = LOAD_DATES[-1]


def _contents(wh):
    return {t: rows_of(wh.table(t)) for t in WAREHOUSE_TABLES}


def test_restart_and_rerun_match_an_uninterrupted_load(spark):
    folder = data_dir("sf0.001")
    plain = replays.load_all(replays.open_warehouse(spark, folder, "t-plain"))
    expected = _contents(plain)
    for stop in ["staging", "dim_product", "fact_product_daily"]:
        wh = replays.load_all(replays.open_warehouse(spark, folder, "t-stop"), LOAD_DATES[:-1])
        wh.stop_after = stop
        try:
            wh.refresh(LAST)
            raise AssertionError("the load should have stopped")
        except StopLoad:
            pass
        wh.stop_after = None
        report = wh.refresh(LAST)
        assert "resumed" in report.values()
        assert _contents(wh) == expected, stop
    plain.refresh(LAST)
    assert _contents(plain) == expected


def test_daily_snapshot_is_stored_by_month(spark):
    wh = replays.open_warehouse(spark, data_dir("sf0.001"), "t-folded", loaders=["fact_product_daily"])
    wh.refresh(LAST)
    stocks = wh.table("staging_stocks").count()
    assert stocks and wh.table("fact_product_daily").count() == stocks * 1461
    assert wh.store.read("fact_product_daily").count() == stocks * 48


def test_reset_keeps_staging_and_rebuilds_facts(spark):
    folder = data_dir("sf0.001")
    wh = replays.load_all(replays.open_warehouse(spark, folder, "t-reset"))
    orders_before = wh.table("fact_order_transactional").count()
    staged = wh.table("staging_store_orders").count()
    wh.reset()
    assert all(wh.table(t).count() == 0 for t in WAREHOUSE_TABLES)
    assert wh.logs().count() == 0
    assert wh.table("staging_store_orders").count() == staged
    wh.refresh(LAST)
    assert wh.table("fact_order_transactional").count() == orders_before


def test_audit_log_has_start_and_finish_per_loader_and_date(spark):
    df = replays.audit_log(spark, data_dir("sf0.001"))
    per = df.groupBy("table_name", "load_date").agg(F.collect_set("status").alias("s")).collect()
    assert len(per) == 11 * 7
    assert all(sorted(r.s) == [2, 3] for r in per)


def test_staged_rows_never_repeat_across_loads(spark):
    df = replays.stage_incremental(spark, data_dir("odd"))
    dup = df.where(F.col("source_table") != "customer_services").groupBy(
        "source_table", "row_id").count().where("count > 1")
    assert dup.count() == 0
    late = df.where(F.col("row_date") >= F.col("loaded_on")).count()
    assert late == 0 and df.where(F.col("row_date") < F.lit(dt.date(2016, 1, 1))).count() == 0


def test_service_types_take_part_in_load_reset_and_restart(spark):
    folder, dates = data_dir("odd"), LOAD_DATES[-2:]
    plain = replays.load_all(replays.open_warehouse(spark, folder, "t-types", service_types=True), dates)
    expected = rows_of(plain.table("dim_service_type"))
    assert expected and plain.logs().where("table_name = 'dim_service_type'").count() == 4
    plain.reset()
    assert plain.table("dim_service_type").count() == 0
    stopped = replays.open_warehouse(spark, folder, "t-types-stop", service_types=True)
    stopped.refresh(dates[0])
    stopped.stop_after = "dim_service_type"
    with pytest.raises(StopLoad):
        stopped.refresh(dates[1])
    stopped.stop_after = None
    assert stopped.refresh(dates[1])["dim_service_type"] == "resumed"
    assert rows_of(stopped.table("dim_service_type")) == expected


def test_batches_record_their_last_dates_as_they_are_written(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType())])
    root = new_run_folder(spark, "t-batches")
    for parts in ({}, {"visits": ("month",)}):
        store = TableStore(spark, f"{root}/{len(parts)}", {"visits": schema}, parts, {"visits": "day"})
        for days in (["2019-02-03", "2019-01-05", None], [], ["2019-03-01"], [None]):
            run, opening = store.begin_run(LAST)
            rows = spark.createDataFrame([(1, d and dt.date.fromisoformat(d)) for d in days], schema)
            store.commit([*opening, *store.write_batch("visits", rows.withColumn("month", F.date_format("day", "yyyy-MM")), run)])
        for known in (store, TableStore(spark, store.root, {"visits": schema}, parts, {"visits": "day"})):
            assert known.last_date("visits") == dt.date(2019, 3, 1)
            assert [known.batches_since("visits", dt.date(2019, *day)) for day in ((2, 3), (2, 4), (3, 2))] == [[1, 3], [3], []]
        assert store.read("visits").count() == 5
