"""Source tables and the views a load takes of them.

A load at date ``L`` sees, for a dated full extract, the latest extract dated on or before
``L``; for an event table, the rows recorded before ``L``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.schemas import OPTIONAL_SCHEMAS, SOURCE_SCHEMAS

# The load schedule of the retail model: every dimension source is extracted on these dates
# and the warehouse is loaded once at each of them.
LOAD_DATES = (
    dt.date(2016, 1, 1), dt.date(2016, 9, 1), dt.date(2017, 5, 1), dt.date(2018, 1, 1),
    dt.date(2018, 9, 1), dt.date(2019, 5, 1), dt.date(2020, 1, 1),
)
# Business dates before this floor never load.
MIN_DATE = dt.date(2016, 1, 1)
# Reports cover the four business years.
REPORT_START, REPORT_END = dt.date(2016, 1, 1), dt.date(2020, 1, 1)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder/name.parquet`` with its declared columns and types."""
    schema = SOURCE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
    frame = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return frame.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Source:
    """The raw source tables of one delivery folder, read lazily and by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)


def extract_at(extracts: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Rows of the latest extract dated on or before ``load_date``, without ``extracted_on``.

    The extract date is a scalar subquery, so the filter runs in the same plan as the scan.
    """
    cutoff = F.lit(as_date(load_date))
    latest = extracts.where(F.col("extracted_on") <= cutoff).agg(F.max("extracted_on"))
    picked = extracts.where(F.col("extracted_on") == latest.scalar())
    return picked.drop("extracted_on")


def extract_on(extracts: DataFrame, extract_date: dt.date | str) -> DataFrame:
    """Rows of the extract dated exactly ``extract_date``, without ``extracted_on``."""
    return extracts.where(F.col("extracted_on") == F.lit(as_date(extract_date))).drop(
        "extracted_on")


def last_extract_values(extracts: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the given columns as they were in the latest extract holding the key."""
    packed = F.max(F.struct("extracted_on", *columns)).alias("_last")
    return extracts.groupBy(key).agg(packed).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in columns])


def recorded_before(events: DataFrame, load_date: dt.date | str) -> Column:
    """Predicate: the event row had reached the source before the load at ``load_date``."""
    return F.col("recorded_at") < F.lit(dt.datetime.combine(as_date(load_date), dt.time()))


def latest_versions(orders: DataFrame, key: str = "order_id",
                    version_col: str = "recorded_at") -> DataFrame:
    """One row per key: the version with the largest ``version_col``.

    Rows that tie on (key, version) are exact copies, so any of them is the version. A
    ``max`` over a struct led by the version column is a hash aggregate with a map-side
    partial step, so an order sent many times does not gather its copies in one task.
    """
    others = [c for c in orders.columns if c not in (key, version_col)]
    packed = F.max(F.struct(version_col, *others)).alias("_v")
    return orders.groupBy(key).agg(packed).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in others], F.col(f"_v.{version_col}").alias(version_col))


def first_versions(orders: DataFrame, key: str = "order_id",
                   version_col: str = "recorded_at") -> DataFrame:
    """One row per key: the version with the smallest ``version_col``."""
    others = [c for c in orders.columns if c not in (key, version_col)]
    packed = F.min(F.struct(version_col, *others)).alias("_v")
    return orders.groupBy(key).agg(packed).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in others], F.col(f"_v.{version_col}").alias(version_col))
