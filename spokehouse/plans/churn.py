"""Which customers of the online shop have stopped ordering, learned from its past.

A customer's history is summed up as of a date from the orders before it. Dates at least six months
back have known outcomes, so the model learns from those, one every quarter, and scores the
customers as of the date asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.session import written
from spokehouse.sources.tables import REPORT_END

MONTHS_AHEAD = 6
SNAPSHOTS = 8
FEATURES = ["silence", "pace", "overdue", "days", "age", "last_half_year", "last_year"]
WEB_ORDERS = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("order_date", T.DateType())])


def months_before(day: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` before that of ``day``."""
    count = day.year * 12 + day.month - 1 - months
    return dt.date(count // 12, count % 12 + 1, 1)


def order_histories(orders: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per date and customer with an order before it: how long the customer has been silent,
    the usual pace between days with orders, how far the silence exceeds it, and how many such days
    there were. Nothing dated on or after the date is used; repeated rows and lines of an order
    count once, and rows without customer or date not at all."""
    days = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date").distinct()
    seen = days.withColumn("as_of", F.explode(F.array(*map(F.lit, dates)))).where("order_date < as_of")
    ago = F.datediff("as_of", "order_date")
    sums = seen.groupBy("as_of", "customer_id").agg(
        F.min(ago).alias("silent"), F.max(ago).alias("age"), F.count("*").alias("days"),
        F.count_if(ago <= 182).alias("last_half_year"), F.count_if(ago <= 365).alias("last_year"))
    # Half a gap more keeps the pace of those who ordered on one day apart from zero.
    pace = (F.col("age") - F.col("silent") + 60) / F.col("days")
    return sums.select(
        "as_of", "customer_id", F.log1p("silent").alias("silence"), F.log(pace).alias("pace"),
        (F.col("silent") / pace).alias("overdue"), *[F.col(c).cast("double").alias(c) for c in FEATURES[3:]])


def with_outcomes(histories: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``churned``: 1 if the customer has no order from ``as_of`` to the day before the same date
    six months later, else 0."""
    dates = histories.select("as_of").distinct()
    later = (orders.select("customer_id", "order_date").distinct()
             .join(F.broadcast(dates), (F.col("order_date") >= F.col("as_of"))
                   & (F.col("order_date") < F.add_months("as_of", MONTHS_AHEAD)))
             .select("as_of", "customer_id").distinct().withColumn("_came", F.lit(True)))
    return histories.join(later, ["as_of", "customer_id"], "left").withColumn(
        "churned", F.when(F.col("_came"), 0.0).otherwise(1.0)).drop("_came")


def score_churn(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """The probability that each customer with an order before ``as_of`` places none in the six months
    from then on. Neither the scores nor the model use anything dated on or after ``as_of``.

    If all past outcomes are the same, or none is known yet, every customer gets the share of
    churned ones, with one more of each outcome.
    """
    orders = orders.where(F.col("order_date") < F.lit(as_of))
    dates = [months_before(as_of, MONTHS_AHEAD + 3 * step) for step in range(SNAPSHOTS)]
    past = written(with_outcomes(order_histories(orders, dates), orders), "churn-history")
    now = order_histories(orders, [as_of])
    rows, churned = past.agg(F.count("*"), F.coalesce(F.sum("churned"), F.lit(0.0))).first()
    if churned in (0, rows):
        return now.select("as_of", "customer_id", F.lit((churned + 1) / (rows + 2)).alias("churn_probability"))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(labelCol="churned", maxDepth=3, maxIter=20, stepSize=0.25, minInstancesPerNode=20,
                          subsamplingRate=0.7, seed=1).fit(features.transform(past))
    return model.transform(features.transform(now)).select(
        "as_of", "customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def customer_churn_model(spark: SparkSession, source_dir: str,
                         dates: tuple[dt.date, ...] = (REPORT_END, dt.date(2019, 7, 1))) -> DataFrame:
    """Churn scores of the online shop's customers as of each date, each from a model of its own past."""
    orders = spark.read.parquet(f"{source_dir}/web_orders.parquet").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in WEB_ORDERS])
    scores = [score_churn(orders, day) for day in dates]
    found = scores[0]
    for more in scores[1:]:
        found = found.unionByName(more)
    return found
