"""Estimates against exact values, models against held-out data and brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spokehouse.plans import churn, estimates
from spokehouse.plans.sales import report_lines, report_orders
from spokehouse.sources.tables import Source
from tests.conftest import data_dir, rows_of


def test_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = estimates.approx_distinct_customers(spark, folder)
    exact = report_orders(Source(spark, folder)).groupBy(
        "store_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.countDistinct("customer_id").alias("exact"))
    rows = est.join(exact, ["store_id", "month"]).collect()
    assert rows and all(abs(r.customers_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def test_quantiles_are_order_values_of_the_right_rank(spark):
    folder = data_dir("sf0.01")
    lines = report_lines(Source(spark, folder), keep_orders_without_lines=True)
    values = lines.groupBy("order_id", "store_id", F.year("order_date").alias("year")).agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("double").alias("v")).collect()
    groups = {}
    for r in values:
        groups.setdefault((r.store_id, r.year), []).append(r.v)
    for r in estimates.approx_order_value_quantiles(spark, folder).collect():
        vals = sorted(groups[(r.store_id, r.year)])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_sampled_estimate_close_for_large_strata(spark):
    folder = data_dir("sf0.1")
    est = estimates.sampled_sales_estimate(spark, folder)
    exact = (report_lines(Source(spark, folder)).where(F.col("discount").isNotNull())
             .groupBy("store_id", F.year("order_date").cast("int").alias("year"))
             .agg(F.sum("net").cast("double").alias("exact")))
    rows = est.join(exact, ["store_id", "year"]).where("lines >= 5000").collect()
    assert rows
    for r in rows:
        assert abs(r.net_estimate - r.exact) <= 0.05 * r.exact
        assert abs(r.sampled_lines - 0.1 * r.lines) <= 0.2 * 0.1 * r.lines


def test_churn_scores_on_held_out_half_year(spark):
    orders = spark.read.parquet(f"{data_dir('sf0.1')}/web_orders.parquet")
    scores = churn.score_churn(orders, dt.date(2019, 7, 1))
    error, share = churn.with_outcomes(scores, orders).agg(
        F.avg((F.col("churn_probability") - F.col("churned")) ** 2), F.avg("churned")).first()
    assert error <= 0.56 * share * (1 - share)


def test_churn_scores_use_nothing_after_their_date(spark):
    # Made-up orders: customer 1 orders each month, customer 2 stops, customer 3 begins later.
    rows = [(1, dt.date(2018, month, 5)) for month in range(1, 13)] + [(2, dt.date(2018, 1, 9)), (None, dt.date(2018, 2, 1)),
                                                                     (2, dt.date(2018, 1, 9)), (1, None)]
    later = [(3, dt.date(2019, 1, 1)), (2, dt.date(2019, 2, 1))]
    schema, day = "customer_id long, order_date date", dt.date(2019, 1, 1)
    found = rows_of(churn.score_churn(spark.createDataFrame(rows, schema), day))
    assert [row[1] for row in found] == [1, 2] and all(0 <= row[2] <= 1 for row in found)
    assert rows_of(churn.score_churn(spark.createDataFrame(rows + later, schema), day)) == found
    one_outcome = churn.score_churn(spark.createDataFrame(rows[:12], schema), day).collect()
    assert len(one_outcome) == 1 and 0 < one_outcome[0]["churn_probability"] < 0.5
    assert churn.score_churn(spark.createDataFrame([], schema), day).count() == 0
