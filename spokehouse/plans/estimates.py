"""Approximate and sampled reports: sketches where an exact answer needs a large shuffle,
and a stratified sample estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.plans.sales import report_lines, report_orders
from spokehouse.sources.tables import Source

SAMPLE_RATE = 0.1
SAMPLE_SEED = 20160101


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and an estimate of distinct customers per store and month.

    The estimate is a HyperLogLog++ sketch (1% relative standard deviation), merged per
    group without shuffling customer ids.
    """
    orders = report_orders(Source(spark, source_dir))
    return orders.groupBy("store_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("customers_estimate"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net value per store and year."""
    lines = report_lines(Source(spark, source_dir), keep_orders_without_lines=True)
    values = lines.groupBy("order_id", "store_id", F.year("order_date").cast("int").alias("year")).agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10000)
    agg = values.groupBy("store_id", "year").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("store_id", "year", "orders", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of a year's order lines, with their line counts.

    Counts per (year, product) aggregate map-side before the shuffle, so a product on a
    third of all lines costs no more than any other; the counts are exact.
    """
    lines = report_lines(Source(spark, source_dir))
    counts = lines.groupBy(F.year("order_date").cast("int").alias("year"), "product_id").agg(
        F.count(F.lit(1)).alias("lines_estimate"))
    year_total = F.sum("lines_estimate").over(Window.partitionBy("year"))
    return (counts.withColumn("_total", year_total)
            .where(F.col("lines_estimate") >= F.col("_total") * share)
            .select("year", "product_id", "lines_estimate"))


def sampled_sales_estimate(spark: SparkSession, source_dir: str, rate: float = SAMPLE_RATE,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Net sales per store and year estimated from a 10% random sample of order lines.

    Every line is kept with probability ``rate``, independently, so each (store, year)
    stratum is sampled at that rate. Line values are heavy-tailed, so within a stratum the
    estimate is post-stratified by value band (powers of two of price x quantity): each
    band's sampled mean net is scaled by the band's line count. Within a band values differ
    by at most a factor of two, which keeps the estimate's spread small.
    """
    lines = report_lines(Source(spark, source_dir)).where(F.col("discount").isNotNull())
    band = F.floor(F.log2(F.col("list_price") * F.col("quantity") + F.lit(1))).cast("int")
    keyed = lines.select("store_id", F.year("order_date").cast("int").alias("year"),
                         band.alias("band"), F.col("net").cast("double").alias("net"),
                         (F.rand(seed) < rate).alias("_in"))
    cells = keyed.groupBy("store_id", "year", "band").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_in"), 1)).alias("s"),
        F.sum(F.when(F.col("_in"), F.col("net"))).alias("sn"))
    strata = cells.groupBy("store_id", "year").agg(
        F.sum("n").alias("lines"), F.sum("s").alias("sampled_lines"),
        F.sum(F.when(F.col("s") > 0, F.col("sn") * F.col("n") / F.col("s"))).alias("_covered"),
        F.sum(F.when(F.col("s") == 0, F.col("n"))).alias("_uncovered"),
        F.sum("sn").alias("_sn"))
    mean = F.col("_sn") / F.col("sampled_lines")
    estimate = (F.coalesce(F.col("_covered"), F.lit(0.0))
                + F.coalesce(F.col("_uncovered"), F.lit(0)) * F.coalesce(mean, F.lit(0.0)))
    return strata.select("store_id", "year", F.col("lines").cast("long"),
                         F.col("sampled_lines").cast("long"),
                         estimate.cast("double").alias("net_estimate"))
