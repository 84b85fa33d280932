"""Streams of order headers, order lines and card uses, and the tables they keep current.

Each stream is read with ``readStream`` from a folder of Parquet files (new files are new
micro-batches) and written with a checkpoint, so a stopped query restarts where it left off.

* ``dedup_stream``: stateful ``dropDuplicates`` on the key with no watermark, into the
  exactly-once Parquet file sink; a key is emitted once, however late its copies come.
* ``order_stream``: every batch is merged into a table of current orders.
* ``sales_stream``: orders and lines arrive in one stream. What the orders of a batch added to the
  totals before is taken back and what they add now is put in, so totals follow an order that
  moves to other staff without a look at the rest of history.

The tables are the same for every batch split and arrival order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions import money
from spokehouse.schemas import SOURCE_SCHEMAS
from spokehouse.sources.tables import REPORT_END, REPORT_START
from spokehouse.streaming.kept import Copies, KeptTable, KeptTables

ORDER_COLUMNS = ["customer_id", "order_date", "required_date", "store_id", "staff_id"]
LINE_COLUMNS = SOURCE_SCHEMAS["order_items"].names
COUNTS = ["orders", "lines", "units", "net"]


def read_feed(spark: SparkSession, folder: str, table: str, pattern: str = "*.parquet",
              files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` whose names match
    ``pattern``, and over the part files of subfolders that match it. Files added later arrive
    as new micro-batches."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{pattern}")


def dedup_stream(stream: DataFrame, key: str, out_path: str, checkpoint: str) -> StreamingQuery:
    """Emit each ``key`` once, as first received, into a Parquet file sink."""
    return (stream.dropDuplicates([key]).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).option("path", out_path)
            .outputMode("append").trigger(availableNow=True).start())


# ------------------------------------------------------------------------- current orders

def received_orders(orders: DataFrame) -> DataFrame:
    """Order versions in the form in which current orders are kept; rows without id are left out."""
    return orders.where("order_id IS NOT NULL").select(
        "order_id", F.struct("recorded_at", *ORDER_COLUMNS).alias("version"), F.array("recorded_at").alias("received"))


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order: its latest version and when each version was recorded. The distinct times
    are gathered first, so that an order sent many times stays small."""
    times = orders.select("order_id", "version", F.explode_outer("received").alias("at"))
    return times.groupBy("order_id").agg(F.max("version").alias("version"), F.collect_set("at").alias("received"))


ORDERS = KeptTable("orders", T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("version", T.StructType([SOURCE_SCHEMAS["store_orders"][c] for c in ["recorded_at", *ORDER_COLUMNS]])),
    T.StructField("received", T.ArrayType(T.TimestampNTZType()))]), ("order_id",), latest_orders)


def order_stream(stream: DataFrame, tables: KeptTables, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of order versions into the table of current orders."""

    def merge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        copies = tables.copies(spark, before=number)
        tables.publish(spark, tables.merge(ORDERS, received_orders(batch), copies, number), number)

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_orders(spark: SparkSession, tables: KeptTables) -> DataFrame:
    """One row per order: its latest-recorded version and the number of distinct versions."""
    return tables.current(spark, ORDERS).select(
        "order_id", *[f"version.{c}" for c in ORDER_COLUMNS], "version.recorded_at", F.size("received").cast("long").alias("versions"))


# ------------------------------------------------------------------------- running totals

LINES = KeptTable("lines", SOURCE_SCHEMAS["order_items"], ("order_id",), lambda lines: lines.dropDuplicates())


def totals_table(*key: str) -> KeptTable:
    """Totals per key; keys without any order left are dropped."""
    def add(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast(t.dataType).alias(c) for c, t in zip(COUNTS, counts)]
        return rows.groupBy(*key).agg(*sums).where("orders <> 0")

    counts = [T.StructField(c, T.DecimalType(38, 4) if c == "net" else T.LongType()) for c in COUNTS]
    return KeptTable("totals", T.StructType([SOURCE_SCHEMAS["store_orders"][c] for c in key] + counts), key, add)


STAFF_TOTALS = totals_table("staff_id")
DAILY_TOTALS = totals_table("store_id", "order_date")


def contributions(orders: DataFrame, lines: DataFrame, totals: KeptTable, with_lines: bool) -> DataFrame:
    """What orders of the reported years add to the totals; ``with_lines`` leaves out those without lines."""
    dated = orders.select("order_id", "version.*").drop("recorded_at").where(
        (F.col("order_date") >= F.lit(REPORT_START)) & (F.col("order_date") < F.lit(REPORT_END)))
    sold = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum(money.net()).alias("net"))
    added = dated.join(sold, "order_id", "inner" if with_lines else "left").withColumn("orders", F.lit(1))
    return added.groupBy(*totals.key).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(totals.schema[c].dataType).alias(c) for c in COUNTS])


def both_feeds(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order versions and order lines as one stream, each in a column of its own."""
    return orders.select("order_id", F.struct(*orders.columns).alias("header")).unionByName(
        lines.select("order_id", F.struct(*LINE_COLUMNS).alias("line")), allowMissingColumns=True)


def sales_stream(stream: DataFrame, tables: KeptTables, totals: KeptTable, checkpoint: str,
                 with_lines: bool = False) -> StreamingQuery:
    """Keep ``totals`` current with a stream of ``both_feeds``."""

    def merge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # On disk, so that it takes no memory from the joins and sums that read it.
        batch = batch.where("order_id IS NOT NULL").persist(StorageLevel.DISK_ONLY)
        before = tables.copies(spark, before=number)
        ids, buckets = batch.select("order_id").distinct(), tables.touched(batch, ("order_id",))
        headers = batch.where("header IS NOT NULL").select("header.*")
        after = tables.merge(ORDERS, received_orders(headers), before, number)
        after = tables.merge(LINES, batch.where("line IS NOT NULL").select("line.*"), after, number)
        # Buckets that were empty before now hold this batch alone: there is nothing to pick out or to take back.
        held = any((table.name, bucket) in before for table in (ORDERS, LINES) for bucket in buckets)

        def added(copies: Copies) -> DataFrame:
            orders, lines = (tables.read(spark, table, copies, buckets) for table in (ORDERS, LINES))
            if held:
                orders, lines = (rows.join(ids, "order_id", "left_semi") for rows in (orders, lines))
            return contributions(orders, lines, totals, with_lines)

        changed = added(after)
        if held:
            changed = changed.unionByName(added(before).select(*totals.key, *[(-F.col(c)).alias(c) for c in COUNTS]))
        changed.persist()  # one row per key of the totals; the merge reads it twice
        tables.publish(spark, tables.merge(totals, changed, after, number), number)
        changed.unpersist()
        batch.unpersist()

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_totals(spark: SparkSession, tables: KeptTables, totals: KeptTable) -> DataFrame:
    """The totals after the last finished batch, money rounded half up to cents."""
    counts = COUNTS[:3] if totals is STAFF_TOTALS else COUNTS[:2]
    return tables.current(spark, totals).select(
        *totals.key, *counts, money.round_cents(F.col("net")).alias("net_sales"))
