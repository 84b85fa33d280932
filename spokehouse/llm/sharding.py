"""Balanced shards of a corpus, with equal texts kept together."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.textops import utf8_size
from spokehouse.session import new_run_folder

EXACT_SIZES = 1 << 16
ROWS_PER_BUCKET = 50_000


def size_class(load: Column) -> Column:
    """Groups whose sizes differ by less than one part in 4096 are scheduled alike; sizes below
    ``EXACT_SIZES`` are exact. That bounds the classes to some 250,000 at any corpus size."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(load)) - 12, F.lit(0)))
    return F.when(load < EXACT_SIZES, load).otherwise((F.floor(load / step) * step).cast("long"))


def longest_first(classes: list[tuple[int, int, float]], shards: int) -> dict[int, list[int]]:
    """Schedule groups by longest processing time: largest first, each to the shard with the
    least load so far.

    ``classes`` has (class, number of groups, mean size); the result has how many groups of
    each class every shard gets. While the loads differ by less than the size at hand, the next
    groups go to each shard in turn, so that whole turns are dealt at once.
    """
    heap = [(0.0, shard) for shard in range(shards)]
    dealt = {}
    for name, count, size in sorted(classes, key=lambda c: (-c[2], c[0])):
        quota = [0] * shards
        while count:
            if count >= shards and max(heap)[0] - heap[0][0] < size:
                turns = count // shards
                quota = [n + turns for n in quota]
                heap = [(load + turns * size, shard) for load, shard in heap]
                count -= turns * shards
            else:
                load, shard = heap[0]
                heapq.heapreplace(heap, (load + size, shard))
                quota[shard] += 1
                count -= 1
        dealt[name] = quota
    return dealt


def numbered(rows: DataFrame, group: str, spread: Column, order: list[str], buckets: int,
             name: str) -> DataFrame:
    """Add gapless numbers from 0 within each ``group``, without bringing a group to one task:
    rows are numbered inside buckets, which follow one another."""
    rows = rows.withColumn("_bucket", F.pmod(spread, F.lit(buckets)))
    sizes = rows.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    ranked = rows.withColumn("_rank", F.row_number().over(inside) - 1)
    joined = ranked.join(sizes, (F.col(group) == F.col("_g")) & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn(name, F.col("_rank") + F.col("_before")).drop("_g", "_b", "_rank", "_before", "_bucket")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes, equal texts together.

    Returns the rows of ``docs`` with all their columns, and shard and slot, a gapless number
    within the shard; columns that had these names are replaced. Sizes are UTF-8 bytes plus 1,
    and a NULL text counts as empty. Repeated rows are kept. A group of equal texts stays whole
    even if it exceeds an even share; the other groups fill the other shards.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    # Rows get a number of their own, since ids may be NULL or repeated.
    docs.select(F.monotonically_increasing_id().alias("_row"), (utf8_size(F.col("text")) + 1).alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_hash"),
                F.struct("*").alias("_document")).write.parquet(f"{folder}/texts")
    stored = spark.read.parquet(f"{folder}/texts")
    texts = stored.drop("_document")
    key = ["_hash", "text_crc32", "size"]
    groups = texts.groupBy(*key).agg((F.count("*") * F.col("size")).alias("_load"))
    groups = groups.withColumn("_class", size_class(F.col("_load")))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    classes = groups.groupBy("_class").agg(F.count("*"), F.avg("_load")).collect()
    quotas = longest_first([tuple(row) for row in classes], shards)
    buckets = sum(row[1] for row in classes) // ROWS_PER_BUCKET + 1
    ranked = numbered(groups, "_class", F.col("_hash"), key, buckets, "_place")
    plan = spark.createDataFrame(list(quotas.items()), "_class long, _quota array<long>")
    # The shard is the first whose share of the class reaches past the group's place.
    shard = F.aggregate("_quota", F.struct(F.lit(0).alias("at"), F.col("_place").alias("left")),
                        lambda s, n: F.when((s["left"] < 0) | (s["left"] < n), F.struct(
                            s["at"].alias("at"), F.lit(-1).cast("long").alias("left")))
                        .otherwise(F.struct((s["at"] + 1).alias("at"), (s["left"] - n).alias("left"))),
                        lambda s: s["at"])
    placed = ranked.join(plan, "_class").select(*key, shard.alias("shard"))
    found = texts.join(placed, key)
    rows = texts.count() // ROWS_PER_BUCKET + 1
    slots = numbered(found, "shard", F.xxhash64("_row"), ["_row"], rows, "slot")
    slots = slots.select("_row", "shard", F.col("slot").cast("long").alias("slot"))
    kept = [F.col("_document")[name].alias(name) for name in docs.columns if name.lower() not in ("shard", "slot")]
    return stored.select("_row", "_document").join(slots, "_row").select(*kept, "shard", "slot")
