"""Fact-table builders: transaction, factless, periodic snapshot and accumulating facts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import money

ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 100_000


def lookup_current_key(fact: DataFrame, dim: DataFrame, on: str, natural: str,
                       surrogate: str, flag: str = "current_flag") -> DataFrame:
    """Add ``surrogate``: the key of the current dimension version of ``fact[on]``, or NULL.

    The dimension is filtered to current versions before the join, which keeps every fact
    row. The current versions are one row per natural key.
    """
    current = dim.where(F.col(flag)).select(F.col(natural).alias(on), surrogate)
    return fact.join(current, on, "left")


def order_lines_fact(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders left-joined to their lines, with quantity, rate and rounded line amounts.

    An order without lines gives one row whose line columns and amounts are NULL. Each
    amount is rounded to cents on its own.
    """
    joined = orders.join(lines, "order_id", "left")
    amounts = money.line_amounts()
    return joined.select(
        "*",
        amounts["gross"].cast("decimal(10,2)").alias("item_income_without_discount"),
        amounts["discount_amount"].cast("decimal(10,2)").alias("discount_amount"),
        amounts["net"].cast("decimal(10,2)").alias("sale_income_with_discount"))


def event_fact(events: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Copy event rows into a fact, renaming ``source -> target`` as given."""
    return events.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def month_spine(levels: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every row of ``levels`` once for each month of ``[start, end)``, with the month's first day in ``_month``."""
    months = F.sequence(F.lit(start.replace(day=1)), F.lit(end - dt.timedelta(days=1)), F.expr("INTERVAL 1 MONTH"))
    return levels.withColumn("_month", F.explode(months))


def month_days(start: dt.date, end: dt.date) -> tuple[Column, Column]:
    """The first and the last day of ``_month`` in ``[start, end)``."""
    return F.greatest("_month", F.lit(start)), F.least(F.last_day("_month"), F.lit(end - dt.timedelta(days=1)))


def spread_days(months: DataFrame, rows: int, start: dt.date, end: dt.date, day_col: str) -> DataFrame:
    """Each row of a month spine once for each of the month's days in ``[start, end)``.

    A few rows become very many, so they are first dealt to as many tasks as the result needs at
    ``ROWS_PER_TASK``, month by month. A smaller result is dealt to all cores, in parts of at least
    ``MIN_ROWS_PER_TASK``. ``rows`` is the number of level rows.
    """
    made = rows * (end - start).days
    cores = months.sparkSession.sparkContext.defaultParallelism
    tasks = max(math.ceil(made / ROWS_PER_TASK), min(made // MIN_ROWS_PER_TASK, cores))
    if tasks > 1:
        plain = [name for name, kind in months.dtypes if name != "_month" and not kind.startswith("map")]
        months = months.repartitionByRange(tasks, "_month", F.xxhash64(*plain))
    return months.withColumn(day_col, F.explode(F.sequence(*month_days(start, end)))).drop("_month")


def day_spine(levels: DataFrame, start: dt.date, end: dt.date, day_col: str = "date") -> DataFrame:
    """Every row of ``levels`` once for each day of ``[start, end)``; no rows if there are no days."""
    if start >= end:
        return levels.withColumn(day_col, F.lit(None).cast("date")).limit(0)
    return spread_days(month_spine(levels, start, end), levels.count(), start, end, day_col)


def periodic_snapshot(levels: DataFrame, flows: DataFrame, keys: list[str], start: dt.date,
                      end: dt.date, measures: dict[str, Column], zeros: dict[str, Column],
                      day_col: str = "date", month_col: str | None = None, folded: bool = False) -> DataFrame:
    """One row per level row and day of ``[start, end)`` with that day's flow measures.

    ``flows`` are per-line rows with ``keys`` and ``day_col``; ``measures`` aggregate them
    per key and day; ``zeros`` fill days without flows. The daily totals of a key and month are
    gathered into one map and joined to the level rows before the days are made, so only level
    rows and daily totals are shuffled. ``month_col`` names a column for the day's month, such as
    "2019-05", which is made once a month and not once a day.

    With ``folded``, a level row and month stay one row: from ``day_col`` to ``until``, with the measures of
    days that have flows in the map ``by_day``. ``unfold_days`` makes the daily rows of it.
    """
    month_cols = [month_col] if month_col else []
    if start >= end and not folded:
        return levels.select("*", F.lit(None).cast("date").alias(day_col), *[z.alias(n) for n, z in zeros.items()],
                             *[F.lit(None).cast("string").alias(c) for c in month_cols]).limit(0)
    in_window = (F.col(day_col) >= F.lit(start)) & (F.col(day_col) < F.lit(end))
    daily = flows.where(in_window).groupBy(*keys, day_col).agg(
        *[m.alias(name) for name, m in measures.items()])
    month = F.trunc(day_col, "month").alias("_month")
    by_month = daily.groupBy(*keys, month).agg(F.map_from_entries(F.collect_list(
        F.struct(day_col, F.struct(*measures.keys())))).alias("_by_day"))
    spine = month_spine(levels, start, end) if start < end else levels.withColumn("_month", F.lit(start)).limit(0)
    joined = spine.join(by_month, [*keys, "_month"], "left")
    joined = joined.select("*", *[F.date_format("_month", "yyyy-MM").alias(c) for c in month_cols])
    if folded:
        first, last = month_days(start, end)
        return joined.select(*levels.columns, first.alias(day_col), last.alias("until"),
                             F.col("_by_day").alias("by_day"), *month_cols)
    spine = spread_days(joined, levels.count(), start, end, day_col)
    hit = F.element_at(F.col("_by_day"), F.col(day_col))
    cols = [F.coalesce(hit[name], zeros[name]).alias(name) for name in measures]
    return spine.select(*[c for c in levels.columns], day_col, *cols, *month_cols)


def unfold_days(months: DataFrame, zeros: dict[str, Column], day_col: str = "date") -> DataFrame:
    """The daily rows of a folded snapshot; ``zeros`` fill days without flows."""
    days = months.withColumn(day_col, F.explode(F.sequence(day_col, "until")))
    hit = F.element_at("by_day", F.col(day_col))
    return days.withColumns({name: F.coalesce(hit[name], zero) for name, zero in zeros.items()}).drop("until", "by_day")


def staff_daily_partials(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per staff member and day: rounded net, units, joined rows and discount sum/count.

    Orders are left-joined to lines, so an order without lines counts one row.
    """
    joined = orders.join(lines, "order_id", "left").withColumn("_net", money.net())
    return joined.groupBy("staff_id", "order_date").agg(
        money.sum_cents(F.col("_net")).alias("sale"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("discount").cast("decimal(38,2)").alias("discount_sum"),
        F.count("discount").alias("discount_count"),
        money.mean_rate_cents(F.sum("discount"), F.count("discount")).alias("rate"))


def accumulate_staff(prior: DataFrame, partials: DataFrame, legacy_rate: bool = False) -> DataFrame:
    """Merge daily partials into lifetime totals per staff member.

    By default the rate is the sum of all rates over their count, kept as state columns.
    With ``legacy_rate`` the rate is the mean over partials (the prior total counts as one
    partial) of rate x rows, divided by the sum of rows over all partials.
    """
    prior_rows = prior.select(
        "staff_id", F.col("total_sale").alias("sale"), F.col("total_sold_item_count").alias("units"),
        F.col("total_registered_order_count").alias("rows"), "discount_sum", "discount_count",
        F.col("avg_discount_rate").alias("rate"))
    parts = partials.select("staff_id", "sale", "units", "rows", "discount_sum",
                            "discount_count", "rate")
    both = prior_rows.unionByName(parts)
    if legacy_rate:
        weighted = F.sum(F.col("rate") * F.col("rows"))
        rate = money.mean_rate_cents(weighted, F.count("rate") * F.sum("rows"))
    else:
        rate = money.mean_rate_cents(F.sum("discount_sum"), F.sum("discount_count"))
    return both.groupBy("staff_id").agg(
        F.sum("sale").cast(money.CENTS).alias("total_sale"),
        F.sum("units").cast("long").alias("total_sold_item_count"),
        F.sum("rows").cast("long").alias("total_registered_order_count"),
        rate.alias("avg_discount_rate"),
        F.coalesce(F.sum("discount_sum"), F.lit(0)).cast("decimal(38,2)").alias("discount_sum"),
        F.coalesce(F.sum("discount_count"), F.lit(0)).cast("long").alias("discount_count"))
