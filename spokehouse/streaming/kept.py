"""Tables that a stream keeps current, batch by batch.

Rows lie in buckets by the hash of their key. A batch reads and rewrites only the buckets that its
keys fall in, so its cost follows the buckets it touches and not the length of the stream. Each
batch writes new copies of those buckets and then, as one small file, the list of which copy of each
bucket counts. A batch that runs again after a stop starts from the list of the batch before it and
replaces its own copies, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Copies = dict[tuple[str, int], int]  # (table, bucket) -> the batch that wrote the copy that counts
LISTED = "name string, bucket int, written long"


@dataclass(frozen=True)
class KeptTable:
    """A table's columns, the key that places its rows, and how rows of one key become one state."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]


class KeptTables:
    """The kept tables of one stream, under one folder. The number of buckets is fixed at the start;
    choose it so that a bucket's rows fit a few tasks."""

    def __init__(self, folder: str, buckets: int = 32):
        self.folder = folder
        self.buckets = buckets

    def bucket_of(self, key: tuple[str, ...]) -> F.Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def copies(self, spark: SparkSession, before: int | None = None) -> Copies:
        """Which copy of each bucket counts after the last batch, or after the last one ``before``."""
        try:
            lists = spark.read.schema(f"{LISTED}, batch long").parquet(f"{self.folder}/lists")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        if before is not None:
            lists = lists.where(F.col("batch") < before)
        last = lists.agg(F.max("batch")).first()[0]
        rows = lists.where(F.col("batch") == last).collect() if last is not None else []
        return {(row["name"], row["bucket"]): row["written"] for row in rows}

    def read(self, spark: SparkSession, table: KeptTable, copies: Copies, buckets: set[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its buckets, in the given copies."""
        paths = [f"{self.folder}/{table.name}/{written}/bucket={bucket}" for (name, bucket), written in sorted(copies.items())
                 if name == table.name and (buckets is None or bucket in buckets)]
        if not paths:
            return spark.createDataFrame([], table.schema)
        return spark.read.schema(table.schema).parquet(*paths)

    def touched(self, rows: DataFrame, key: tuple[str, ...]) -> set[int]:
        return {row[0] for row in rows.select(self.bucket_of(key)).distinct().collect()}

    def merge(self, table: KeptTable, changes: DataFrame, copies: Copies, batch: int) -> Copies:
        """Combine ``changes`` with the rows that their buckets hold; returns the new copies."""
        spark, buckets = changes.sparkSession, self.touched(changes, table.key)
        if not buckets:
            return copies
        merged = table.combine(self.read(spark, table, copies, buckets).unionByName(changes))
        placed = merged.select(*table.schema.names, self.bucket_of(table.key).alias("bucket"))
        target = f"{self.folder}/{table.name}/{batch}"
        placed.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(target)
        kept = {row[0] for row in spark.read.schema("bucket int").parquet(target).distinct().collect()}
        gone = {(table.name, bucket) for bucket in buckets - kept}  # all rows of these were combined away
        return {place: written for place, written in copies.items() if place not in gone} | {
            (table.name, bucket): batch for bucket in kept}

    def publish(self, spark: SparkSession, copies: Copies, batch: int) -> None:
        """Make ``copies`` the present content of all tables."""
        rows = [(name, bucket, written) for (name, bucket), written in sorted(copies.items())]
        spark.createDataFrame(rows, LISTED).coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/lists/batch={batch}")

    def current(self, spark: SparkSession, table: KeptTable) -> DataFrame:
        """A table as the last finished batch left it."""
        return self.read(spark, table, self.copies(spark))
