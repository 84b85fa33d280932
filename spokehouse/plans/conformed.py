"""Conformed lookups: date dimensions, denormalized products and staff, surrogate keys,
extract comparison and the stock-by-day spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.calendar import gregorian_columns, persian_columns
from spokehouse.operators.facts import day_spine
from spokehouse.operators.keys import assign_keys
from spokehouse.plans.warehouse import denormalize_products, with_manager_names
from spokehouse.sources.tables import REPORT_END, Source, extract_on


def date_range_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of ``[start, end]`` in column ``dateKey``, from ``spark.range``."""
    n = (end - start).days + 1
    return spark.range(max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("dateKey"))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Gregorian date dimension for the days of ``[start, end]``."""
    days = date_range_days(spark, start, end)
    cols = gregorian_columns(F.col("dateKey"))
    return days.select(*[c.alias(n) for n, c in cols.items()], "dateKey")


def with_persian_calendar(df: DataFrame, date_col: str = "dateKey") -> DataFrame:
    """Add the Solar Hijri calendar columns for ``date_col``."""
    cols = persian_columns(F.col(date_col))
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def _order_years(src: Source) -> tuple[dt.date, dt.date]:
    bounds = src("store_orders").agg(F.min("order_date"), F.max("order_date")).first()
    return dt.date(bounds[0].year, 1, 1), dt.date(bounds[1].year, 12, 31)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gregorian date dimension over the whole years of the order dates."""
    start, end = _order_years(Source(spark, source_dir))
    return date_dimension(spark, start, end)


def dim_date_persian(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persian calendar columns for every day of the date dimension."""
    start, end = _order_years(Source(spark, source_dir))
    days = with_persian_calendar(date_range_days(spark, start, end))
    return days


def flatten_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products of the latest extract with brand and category names."""
    src = Source(spark, source_dir)
    return denormalize_products(extract_on(src("products"), REPORT_END), src("brands"),
                                src("categories"))


def flatten_staff_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staff row of the latest extract with its direct manager's names."""
    staff = extract_on(Source(spark, source_dir)("staffs"), REPORT_END)
    return with_manager_names(staff).select("staff_id", "manager_id", "manager_first_name",
                                            "manager_last_name")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense customer keys: the 2018-09-01 customers get 1..n in id order, customers new in
    the 2020-01-01 extract continue from n."""
    customers = Source(spark, source_dir)("customers")
    old = extract_on(customers, dt.date(2018, 9, 1)).select("customer_id").distinct()
    existing = assign_keys(old, 0, "customer_id", "customer_key").checkpoint()
    n = existing.count()
    new = (extract_on(customers, REPORT_END).select("customer_id").distinct()
           .join(existing.select("customer_id"), "customer_id", "left_anti"))
    added = assign_keys(new, n, "customer_id", "customer_key")
    return (existing.withColumn("is_new", F.lit(False))
            .unionByName(added.withColumn("is_new", F.lit(True))))


def product_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each product between the 2018-09-01 and 2019-05-01 extracts."""
    products = Source(spark, source_dir)("products")
    old = extract_on(products, dt.date(2018, 9, 1)).select("product_id",
                                                           F.col("list_price").alias("old_price"),
                                                           F.lit(True).alias("_old"))
    new = extract_on(products, dt.date(2019, 5, 1)).select("product_id",
                                                           F.col("list_price").alias("new_price"),
                                                           F.lit(True).alias("_new"))
    j = old.join(new, "product_id", "full_outer")
    change = (F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "deleted")
              .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "repriced")
              .otherwise("unchanged"))
    return j.select("product_id", change.alias("change"), "old_price", "new_price")


def stock_day_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stock row for each day from 2019-12-25 to 2019-12-31."""
    stocks = Source(spark, source_dir)("stocks")
    spine = day_spine(stocks, dt.date(2019, 12, 25), dt.date(2020, 1, 1))
    return spine.select("store_id", "product_id", "date", "quantity")


DIM_DATE_SQL = """
WITH b AS (SELECT make_date(year(min(order_date)), 1, 1) AS s,
                  make_date(year(max(order_date)), 12, 31) AS e FROM store_orders),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS dateKey FROM b)
SELECT CAST(strftime(dateKey, '%Y%m%d') AS INT) AS TimeKey,
       strftime(dateKey, '%Y-%m-%d') AS FullDateAlternateKey,
       CAST(dayofweek(dateKey) + 1 AS SMALLINT) AS DayNumberOfWeek,
       dayname(dateKey) AS EnglishDayNameOfWeek,
       CAST(day(dateKey) AS SMALLINT) AS DayNumberOfMonth,
       CAST(dayofyear(dateKey) AS SMALLINT) AS DayNumberOfYear,
       CAST((dayofyear(dateKey) - 1 + dayofweek(make_date(year(dateKey), 1, 1))) // 7 + 1
            AS SMALLINT) AS WeekNumberOfYear,
       monthname(dateKey) AS EnglishMonthName, CAST(month(dateKey) AS SMALLINT) AS MonthNumberOfYear,
       CAST(quarter(dateKey) AS SMALLINT) AS CalendarQuarter,
       CAST(year(dateKey) AS SMALLINT) AS CalendarYear,
       CAST(CASE WHEN month(dateKey) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS CalendarSemester,
       dateKey
FROM d
"""

FLATTEN_PRODUCT_SQL = """
SELECT p.product_id, p.product_name, p.brand_id, b.brand_name, p.category_id, c.category_name,
       p.model_year, p.list_price
FROM products p JOIN brands b USING (brand_id) JOIN categories c USING (category_id)
WHERE p.extracted_on = DATE '2020-01-01'
"""

FLATTEN_STAFF_MANAGER_SQL = """
WITH s AS (SELECT * FROM staffs WHERE extracted_on = DATE '2020-01-01')
SELECT s.staff_id, s.manager_id, m.first_name AS manager_first_name,
       m.last_name AS manager_last_name
FROM s LEFT JOIN s m ON m.staff_id = s.manager_id
"""

SURROGATE_KEYS_SQL = """
WITH o AS (SELECT DISTINCT customer_id FROM customers WHERE extracted_on = DATE '2018-09-01'),
n AS (SELECT DISTINCT customer_id FROM customers WHERE extracted_on = DATE '2020-01-01'
      AND customer_id NOT IN (SELECT customer_id FROM o))
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key, false AS is_new FROM o
UNION ALL
SELECT customer_id, (SELECT count(*) FROM o) + row_number() OVER (ORDER BY customer_id), true
FROM n
"""

PRODUCT_CHANGE_DETECTION_SQL = """
WITH o AS (SELECT product_id, list_price FROM products WHERE extracted_on = DATE '2018-09-01'),
n AS (SELECT product_id, list_price FROM products WHERE extracted_on = DATE '2019-05-01')
SELECT coalesce(o.product_id, n.product_id) AS product_id,
       CASE WHEN o.product_id IS NULL THEN 'new' WHEN n.product_id IS NULL THEN 'deleted'
            WHEN o.list_price IS DISTINCT FROM n.list_price THEN 'repriced'
            ELSE 'unchanged' END AS change,
       o.list_price AS old_price, n.list_price AS new_price
FROM o FULL OUTER JOIN n ON o.product_id = n.product_id
"""

STOCK_DAY_SPINE_SQL = """
SELECT store_id, product_id, CAST(d AS DATE) AS date, quantity
FROM stocks, unnest(generate_series(DATE '2019-12-25', DATE '2019-12-31', INTERVAL 1 DAY)) t(d)
"""
