"""Dense surrogate keys that do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spokehouse.session import scratch_root

# Rows per range bucket when ranking new natural keys.
ROWS_PER_BUCKET = 1_000_000


def assign_keys(new: DataFrame, start_after: int, order_by: str, key_col: str,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Give each row of ``new`` a key ``start_after + rank``, ranked by ``order_by``.

    ``order_by`` must be unique within ``new`` (a natural key). The rows are range
    partitioned on it, so bucket ``i`` holds a contiguous run of keys; each bucket is
    ranked on its own and shifted by the row counts of the buckets before it. No step
    gathers all rows into one task, and the keys are the same for any partitioning.
    """
    scratch_root(new.sparkSession)
    total = new.count()
    if total == 0:
        return new.withColumn(key_col, F.lit(None).cast("long")).limit(0)
    buckets = max(1, -(-total // rows_per_bucket))
    ranged = (new.repartitionByRange(buckets, F.col(order_by))
              .withColumn("_bucket", F.spark_partition_id())
              .checkpoint())
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_bucket").count().collect())
    offsets, running = [], start_after
    for bucket, n in counts:
        offsets.append((bucket, running))
        running += n
    offset_frame = new.sparkSession.createDataFrame(offsets, "_bucket int, _offset long")
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_by))
    keyed = ranged.join(F.broadcast(offset_frame), "_bucket")
    keyed = keyed.withColumn(key_col, (F.col("_offset") + rank).cast("long"))
    return keyed.drop("_bucket", "_offset")


def max_key(existing: DataFrame, key_col: str) -> int:
    """The largest existing key, or 0 for an empty table."""
    value = existing.agg(F.max(key_col)).first()[0]
    return int(value or 0)
