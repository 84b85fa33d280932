"""Staging operators: high-water marks, incremental windows and child rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame, date_col: str, min_date: dt.date) -> DataFrame:
    """One row: the largest date in ``target`` (NULL if empty) and the next window start,
    that date plus one day, or ``min_date`` when the target is empty."""
    last = F.max(date_col)
    return target.agg(last.alias("last_date"),
                      F.coalesce(F.date_add(last, 1), F.lit(min_date)).alias("next_start"))


def in_window(date_col: str, start: dt.date | Column, end: dt.date | Column) -> Column:
    """``start <= date < end``; a NULL date is never in a window."""
    lo = start if isinstance(start, Column) else F.lit(start)
    hi = end if isinstance(end, Column) else F.lit(end)
    return (F.col(date_col) >= lo) & (F.col(date_col) < hi)
