"""Streaming jobs over the source tables: each feeds a table through a checkpointed stream
into its sink and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import new_run_folder
from spokehouse.sources.tables import Source
from spokehouse.streaming import feeds
from spokehouse.streaming.kept import KeptTable, KeptTables


def order_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers streamed into the current-order table, the latest version winning."""
    work = new_run_folder(spark, "order-upsert")
    tables = KeptTables(f"{work}/tables")
    stream = feeds.read_feed(spark, source_dir, "store_orders", "store_orders*.parquet")
    feeds.order_stream(stream, tables, f"{work}/checkpoint").awaitTermination()
    return feeds.current_orders(spark, tables)


def _totals(spark: SparkSession, source_dir: str, totals: KeptTable, with_lines: bool) -> DataFrame:
    work = new_run_folder(spark, "sales-totals")
    tables = KeptTables(f"{work}/tables")
    both = feeds.both_feeds(*[feeds.read_feed(spark, source_dir, table, f"{table}*.parquet")
                              for table in ("store_orders", "order_items")])
    feeds.sales_stream(both, tables, totals, f"{work}/checkpoint", with_lines).awaitTermination()
    return feeds.current_totals(spark, tables, totals)


def stream_daily_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net sales per store, kept current as orders and their lines stream in."""
    return _totals(spark, source_dir, feeds.DAILY_TOTALS, with_lines=True)


def stream_staff_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime sales per staff member, kept current as order versions and lines stream in."""
    return _totals(spark, source_dir, feeds.STAFF_TOTALS, with_lines=False)


def stream_gift_usage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card uses streamed with re-sent copies dropped: each use id once, as first received."""
    work = new_run_folder(spark, "gift-usage-dedup")
    stream = feeds.read_feed(spark, source_dir, "gift_card_usages", "gift_card_usages*.parquet")
    query = feeds.dedup_stream(stream, "id", f"{work}/uses", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(Source(spark, source_dir)("gift_card_usages").schema).parquet(
        f"{work}/uses")
