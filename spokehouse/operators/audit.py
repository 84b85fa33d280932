"""Audit-log operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_status(logs: DataFrame) -> DataFrame:
    """Latest event per loader: (table_name, last_date, last_status, finished).

    Events order by time, then status (a finish after a start at the same instant). Names
    compare after trimming white space. The latest event is a ``max`` over a struct, an
    aggregate with a map-side partial step.
    """
    latest = logs.groupBy(F.regexp_replace("table_name", r"^\s+|\s+$", "").alias("table_name")).agg(
        F.max(F.struct("date", "status")).alias("_last"))
    return latest.select("table_name", F.to_date("_last.date").alias("last_date"),
                         F.col("_last.status").cast("smallint").alias("last_status"),
                         (F.col("_last.status") == 3).alias("finished"))
