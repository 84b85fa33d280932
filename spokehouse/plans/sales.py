"""The sales base shared by the reports.

An order counts in its latest-recorded version; its lines are the distinct rows of
``order_items`` (exact repeats once, two different lines sharing a key both count). A line's
net is list_price x quantity x (1 - discount); a line with a NULL discount carries no money.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import money
from spokehouse.sources.tables import REPORT_END, REPORT_START, Source, latest_versions


def distinct_lines(items: DataFrame) -> DataFrame:
    """Distinct order lines, hash-partitioned by ``order_id``.

    Partitioning by ``order_id`` satisfies the de-duplication (whose key contains it) and
    the later join to orders, so the lines are shuffled once.
    """
    return items.repartition("order_id").dropDuplicates().drop("recorded_at")


def report_orders(src: Source, start: dt.date = REPORT_START,
                  end: dt.date = REPORT_END) -> DataFrame:
    """Each order's latest-recorded version with ``order_date`` in ``[start, end)``."""
    latest = latest_versions(src("store_orders"))
    window = (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
    return latest.where(window).drop("recorded_at")


def report_lines(src: Source, start: dt.date = REPORT_START, end: dt.date = REPORT_END,
                 keep_orders_without_lines: bool = False) -> DataFrame:
    """Orders joined to their distinct lines, with the unrounded ``net`` of each line.

    With ``keep_orders_without_lines`` an order without lines keeps one row whose line
    columns are NULL.
    """
    orders = report_orders(src, start, end)
    how = "left" if keep_orders_without_lines else "inner"
    joined = orders.join(distinct_lines(src("order_items")), "order_id", how)
    return joined.withColumn("net", money.net())
