"""Streams give the same tables as one query over all rows, for any batch split and across a restart."""

from __future__ import annotations

import tempfile

import pytest

from spokehouse.sources.tables import Source
from spokehouse.streaming import feeds, jobs
from spokehouse.streaming.kept import KeptTables
from tests.conftest import assert_same, data_dir, rows_of, sql_rows

CURRENT = """SELECT order_id, max_by(COLUMNS(['customer_id', 'order_date', 'required_date', 'store_id', 'staff_id']), recorded_at),
    max(recorded_at) AS recorded_at, count(DISTINCT recorded_at) AS versions FROM store_orders GROUP BY order_id"""
# The latest versions of orders of the reported years, with their distinct lines.
SOLD = """WITH latest AS (SELECT DISTINCT * EXCLUDE (recorded_at) FROM store_orders
        QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY order_id)),
    sold AS (SELECT o.*, l.quantity, l.item_id, round(sum(l.list_price * l.quantity * (1 - l.discount)), 4) AS net, count(l.order_id) AS n
        FROM latest o LEFT JOIN (SELECT DISTINCT * FROM order_items) l USING (order_id)
        WHERE order_date >= '2016-01-01' AND order_date < '2020-01-01' GROUP BY ALL) """
STAFF = SOLD + """SELECT staff_id, count(DISTINCT order_id) AS orders, sum(n)::BIGINT AS lines,
    coalesce(sum(quantity * n), 0)::BIGINT AS units, round(coalesce(sum(net), 0), 2) AS net_sales FROM sold GROUP BY staff_id"""
DAILY = SOLD + """SELECT store_id, order_date, count(DISTINCT order_id) AS orders, sum(n)::BIGINT AS lines,
    round(coalesce(sum(net), 0), 2) AS net_sales FROM sold WHERE n > 0 GROUP BY store_id, order_date"""


def _split(spark, table, parts, folder):
    Source(spark, data_dir("odd"))(table).repartition(parts).write.parquet(folder)


@pytest.mark.parametrize("job, sql", [(jobs.stream_staff_running_totals, STAFF), (jobs.stream_daily_store_sales, DAILY)])
def test_totals_match_one_query_over_all_rows(spark, odd, job, sql):
    found = job(spark, odd)
    assert_same(rows_of(found), sql_rows(odd, sql, found.columns))


def test_current_orders_for_any_split_and_after_a_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-test-")
    _split(spark, "store_orders", 3, f"{root}/orders")
    tables = KeptTables(f"{root}/tables", buckets=4)
    for _ in range(2):  # the second start finds nothing new
        stream = feeds.read_feed(spark, f"{root}/orders", "store_orders", files_per_batch=1)
        feeds.order_stream(stream, tables, f"{root}/checkpoint").awaitTermination()
        found = feeds.current_orders(spark, tables)
        assert rows_of(found) == rows_of(jobs.order_upsert_stream(spark, odd))
    assert found.where("versions > 1").count() > 0
    assert [r[:1] + r[6:] for r in rows_of(found)] == [
        r for r in sql_rows(odd, f"SELECT order_id, recorded_at, versions FROM ({CURRENT}) WHERE order_id IS NOT NULL",
                            ["order_id", "recorded_at", "versions"])]


def _arrive(spark, root, tables, batch, orders=(), lines=()):
    """Stream some made-up orders (id, staff, hour recorded) and lines (id, item, quantity)."""
    spark.createDataFrame(list(orders), "order_id long, staff_id long, hour int").selectExpr(
        "order_id", "1L AS customer_id", "DATE'2018-03-01' AS order_date", "DATE'2018-03-05' AS required_date",
        "1L AS store_id", "staff_id", "TIMESTAMP_NTZ'2018-03-01 00:00:00' + make_interval(0, 0, 0, 0, hour) AS recorded_at",
    ).write.parquet(f"{root}/orders/{batch}")
    spark.createDataFrame(list(lines), "order_id long, item_id int, quantity int").selectExpr(
        "order_id", "item_id", "5L AS product_id", "quantity", "10.00BD AS list_price", "0.10BD AS discount",
        "TIMESTAMP_NTZ'2018-03-01 00:00:00' AS recorded_at").write.parquet(f"{root}/lines/{batch}")
    both = feeds.both_feeds(feeds.read_feed(spark, f"{root}/orders", "store_orders", "*/*.parquet"),
                            feeds.read_feed(spark, f"{root}/lines", "order_items", "*/*.parquet"))
    feeds.sales_stream(both, tables, feeds.STAFF_TOTALS, f"{root}/checkpoint").awaitTermination()
    return [(r["staff_id"], r["orders"], r["lines"], r["units"], float(r["net_sales"]))
            for r in feeds.current_totals(spark, tables, feeds.STAFF_TOTALS).orderBy("staff_id").collect()]


def test_totals_follow_an_order_that_moves_to_other_staff(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    tables = KeptTables(f"{root}/tables", buckets=3)
    assert _arrive(spark, root, tables, 1, lines=[(1, 1, 2), (9, 1, 1)]) == []  # lines before their order
    assert _arrive(spark, root, tables, 2, [(1, 7, 1), (2, 7, 1)]) == [(7, 2, 1, 2, 18.0)]
    assert _arrive(spark, root, tables, 3, [(1, 8, 5)], [(1, 1, 2), (1, 2, 1)]) == [(7, 1, 0, 0, 0.0), (8, 1, 2, 3, 27.0)]
    assert _arrive(spark, root, tables, 4, [(1, 7, 3), (2, 8, 2)]) == [(8, 2, 2, 3, 27.0)]  # a late version changes nothing


def test_a_batch_takes_no_memory_while_it_is_merged(spark):
    held = []

    class Watched(KeptTables):
        def merge(self, table, *rest):
            if table is feeds.LINES:
                held.extend((kept.memSize(), kept.diskSize()) for kept in spark.sparkContext._jsc.sc().getRDDStorageInfo())
            return super().merge(table, *rest)

    root = tempfile.mkdtemp(prefix="stream-test-")
    assert _arrive(spark, root, Watched(f"{root}/tables", buckets=3), 1, [(1, 7, 1)], [(1, 1, 2)]) == [(7, 1, 1, 2, 18.0)]
    assert any(memory == 0 < disk for memory, disk in held)


def test_card_use_dedup_keeps_each_id_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    _split(spark, "gift_card_usages", 3, f"{root}/uses")
    stream = feeds.read_feed(spark, f"{root}/uses", "gift_card_usages", "*.parquet", 1)
    feeds.dedup_stream(stream, "id", f"{root}/out", f"{root}/cp").awaitTermination()
    stream = feeds.read_feed(spark, f"{root}/uses", "gift_card_usages", "*.parquet", 1)
    feeds.dedup_stream(stream, "id", f"{root}/out", f"{root}/cp").awaitTermination()
    out = spark.read.parquet(f"{root}/out")
    src = Source(spark, data_dir("odd"))("gift_card_usages")
    assert out.count() == out.select("id").distinct().count() == src.select("id").distinct().count()
