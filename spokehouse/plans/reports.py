"""Reports over the sales base and the event tables.

Each report is a function ``(spark, source_dir) -> DataFrame``. Where a report's result can
be stated in SQL, the SQL beside it (for DuckDB, over the source tables as views) is the
independent statement the tests compare against.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions import money
from spokehouse.functions.calendar import persian_parts
from spokehouse.operators.joins import distinct_extract_dates, extract_date_for
from spokehouse.plans.sales import distinct_lines, report_lines, report_orders
from spokehouse.sources.tables import REPORT_END, Source, extract_on, latest_versions

# Orders: latest version per order dated in the four report years; lines: distinct rows.
SALES_BASE_SQL = """
WITH o AS (
  SELECT order_id, customer_id, order_date, required_date, store_id, staff_id
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) AS rn
        FROM store_orders)
  WHERE rn = 1 AND order_date >= DATE '2016-01-01' AND order_date < DATE '2020-01-01'
),
l AS (
  SELECT DISTINCT order_id, item_id, product_id, quantity, list_price, discount, recorded_at
  FROM order_items
),
ol AS (
  SELECT o.*, l.item_id, l.product_id, l.quantity, l.list_price, l.discount,
         l.list_price * l.quantity * (1 - l.discount) AS net
  FROM o JOIN l USING (order_id)
),
olx AS (
  SELECT o.*, l.item_id, l.product_id, l.quantity, l.list_price, l.discount,
         l.list_price * l.quantity * (1 - l.discount) AS net
  FROM o LEFT JOIN l USING (order_id)
)
"""


def _src(spark: SparkSession, source_dir: str) -> Source:
    return Source(spark, source_dir)


def _year(col: str = "order_date"):
    return F.year(col).cast("int")


# --------------------------------------------------------------------------- leaderboard

def staff_leaderboard_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three staff members by net sales per store and year.

    Sales count for the order's store and staff. Ties go to the smaller staff id.
    """
    lines = report_lines(_src(spark, source_dir), keep_orders_without_lines=True)
    per_staff = (lines.groupBy("store_id", _year().alias("year"), "staff_id")
                 .agg(F.sum("net").alias("raw")))
    w = Window.partitionBy("store_id", "year").orderBy(
        F.coalesce(F.col("raw"), F.lit(0)).desc(), F.col("staff_id").asc())
    ranked = per_staff.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    return ranked.select("store_id", "year", F.col("rank").cast("int"), "staff_id",
                         F.coalesce(money.round_cents(F.col("raw")),
                                    F.lit(0).cast(money.CENTS)).alias("net_sales"))


STAFF_LEADERBOARD_BY_STORE_SQL = SALES_BASE_SQL + """
, s AS (
  SELECT store_id, CAST(year(order_date) AS INT) AS year, staff_id,
         coalesce(sum(net), 0) AS raw
  FROM olx GROUP BY ALL
)
SELECT store_id, year, rk AS rank, staff_id, CAST(round(raw, 2) AS DECIMAL(20,2)) AS net_sales
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY store_id, year
                                        ORDER BY raw DESC, staff_id) AS INT) AS rk FROM s)
WHERE rk <= 3
"""


# --------------------------------------------------------------------------- customers

def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer as of 2020-01-01."""
    lines = report_lines(_src(spark, source_dir), keep_orders_without_lines=True)
    agg = (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.max("order_date").alias("last_order_date"),
                F.countDistinct("order_id").alias("orders"),
                money.sum_cents(F.col("net")).alias("monetary")))
    return agg.select(
        "customer_id", "last_order_date",
        F.datediff(F.lit(REPORT_END), F.col("last_order_date")).cast("int").alias("recency_days"),
        "orders", "monetary")


CUSTOMER_RFM_SQL = SALES_BASE_SQL + """
SELECT customer_id, max(order_date) AS last_order_date,
       CAST(DATE '2020-01-01' - max(order_date) AS INT) AS recency_days,
       count(DISTINCT order_id) AS orders,
       CAST(coalesce(round(sum(net), 2), 0) AS DECIMAL(20,2)) AS monetary
FROM olx WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of customer cohorts grouped by the month of their first order."""
    orders = report_orders(_src(spark, source_dir)).where(F.col("customer_id").isNotNull())
    month_no = F.year("order_date") * 12 + F.month("order_date") - 1
    active = orders.select("customer_id", month_no.alias("m")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    joined = active.join(cohort, "customer_id")
    sizes = cohort.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (joined.groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    out = counts.join(sizes, "c")
    cohort_month = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"),
                                   F.pmod(F.col("c"), F.lit(12)) + 1)
    return out.select(cohort_month.alias("cohort_month"),
                      F.col("months_since").cast("int"), "active_customers", "cohort_size",
                      (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = SALES_BASE_SQL + """
, a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
        FROM o WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id),
sz AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY c)
SELECT printf('%04d-%02d', c.c // 12, c.c % 12 + 1) AS cohort_month,
       CAST(a.m - c.c AS INT) AS months_since, count(*) AS active_customers,
       any_value(sz.cohort_size) AS cohort_size,
       count(*) / any_value(sz.cohort_size) AS retention
FROM a JOIN c USING (customer_id) JOIN sz ON sz.c = c.c
GROUP BY c.c, a.m - c.c
"""


def store_running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net sales per store with a running total from the first day.

    The window runs over daily totals (one row per store and day), not over lines.
    """
    lines = report_lines(_src(spark, source_dir), keep_orders_without_lines=True)
    daily = lines.groupBy("store_id", "order_date").agg(
        money.sum_cents(F.col("net")).alias("daily_net"))
    w = (Window.partitionBy("store_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("store_id", "order_date", "daily_net",
                        F.sum("daily_net").over(w).cast(money.CENTS).alias("running_net"))


STORE_RUNNING_SALES_SQL = SALES_BASE_SQL + """
, d AS (SELECT store_id, order_date,
               CAST(coalesce(round(sum(net), 2), 0) AS DECIMAL(20,2)) AS daily_net
        FROM olx GROUP BY ALL)
SELECT store_id, order_date, daily_net,
       CAST(sum(daily_net) OVER (PARTITION BY store_id ORDER BY order_date) AS DECIMAL(20,2))
         AS running_net
FROM d
"""


# --------------------------------------------------------------------------- products

def _lines_with_product_extract(src: Source, lines: DataFrame, columns: list[str]) -> DataFrame:
    """Attach, per line, the product's columns from the latest extract on or before the
    order date (the first extract for earlier dates); NULL when the product is absent."""
    products = src("products")
    dates = distinct_extract_dates(products)
    keyed = lines.withColumn("_extract", extract_date_for(F.col("order_date"), dates))
    lookup = products.select("product_id", F.col("extracted_on").alias("_extract"), *columns)
    return keyed.join(lookup, ["product_id", "_extract"], "left").drop("_extract")


def brand_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per brand and year with growth over the previous year."""
    src = _src(spark, source_dir)
    lines = _lines_with_product_extract(src, report_lines(src), ["brand_id"])
    brands = src("brands")
    known = lines.join(brands, "brand_id")
    per_year = known.groupBy("brand_id", "brand_name", _year().alias("year")).agg(
        money.sum_cents(F.col("net")).alias("net_sales"))
    prev = per_year.select("brand_id", (F.col("year") + 1).alias("year"),
                           F.col("net_sales").alias("prev_net_sales"))
    out = per_year.join(prev, ["brand_id", "year"], "left")
    growth = F.when(F.col("prev_net_sales") != 0,
                    (F.col("net_sales") - F.col("prev_net_sales")).cast("double")
                    / F.col("prev_net_sales").cast("double"))
    return out.select("brand_id", "brand_name", "year", "net_sales", "prev_net_sales",
                      growth.alias("growth"))


_PRODUCT_ASOF_SQL = """
, ed AS (SELECT DISTINCT extracted_on FROM products),
le AS (
  SELECT ol.*, coalesce((SELECT max(extracted_on) FROM ed WHERE extracted_on <= ol.order_date),
                        (SELECT min(extracted_on) FROM ed)) AS e
  FROM ol
),
lp AS (
  SELECT le.*, p.brand_id, p.category_id
  FROM le LEFT JOIN products p ON p.product_id = le.product_id AND p.extracted_on = le.e
)
"""

BRAND_YOY_GROWTH_SQL = SALES_BASE_SQL + _PRODUCT_ASOF_SQL + """
, y AS (
  SELECT lp.brand_id, b.brand_name, CAST(year(order_date) AS INT) AS year,
         CAST(coalesce(round(sum(net), 2), 0) AS DECIMAL(20,2)) AS net_sales
  FROM lp JOIN brands b ON b.brand_id = lp.brand_id GROUP BY ALL
)
SELECT y.*, p.net_sales AS prev_net_sales,
       CASE WHEN p.net_sales <> 0 THEN CAST(y.net_sales - p.net_sales AS DOUBLE)
                                       / CAST(p.net_sales AS DOUBLE) END AS growth
FROM y LEFT JOIN y p ON p.brand_id = y.brand_id AND p.year = y.year - 1
"""


def category_mix_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each product category in a store's yearly net sales."""
    src = _src(spark, source_dir)
    lines = _lines_with_product_extract(src, report_lines(src), ["category_id"])
    groups = lines.groupBy("store_id", _year().alias("year"), "category_id").agg(
        F.sum("net").alias("raw"))
    w = Window.partitionBy("store_id", "year")
    total = F.sum("raw").over(w)
    share = F.when(total != 0, F.col("raw").cast("double") / total.cast("double"))
    return groups.select("store_id", "year", "category_id",
                         F.coalesce(money.round_cents(F.col("raw")),
                                    F.lit(0).cast(money.CENTS)).alias("net_sales"),
                         share.alias("share"))


CATEGORY_MIX_BY_STORE_SQL = SALES_BASE_SQL + _PRODUCT_ASOF_SQL + """
, g AS (SELECT store_id, CAST(year(order_date) AS INT) AS year, category_id, sum(net) AS raw
        FROM lp GROUP BY ALL)
SELECT store_id, year, category_id,
       CAST(coalesce(round(raw, 2), 0) AS DECIMAL(20,2)) AS net_sales,
       CASE WHEN sum(raw) OVER (PARTITION BY store_id, year) <> 0
            THEN CAST(raw AS DOUBLE) / CAST(sum(raw) OVER (PARTITION BY store_id, year) AS DOUBLE)
       END AS share
FROM g
"""


def sales_by_persian_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and net sales per Solar Hijri year and month."""
    lines = report_lines(_src(spark, source_dir), keep_orders_without_lines=True)
    p = persian_parts(F.col("order_date"))
    return (lines.groupBy(p["year"].cast("int").alias("persian_year"),
                          p["month"].cast("int").alias("persian_month"))
            .agg(F.countDistinct("order_id").alias("orders"),
                 money.sum_cents(F.col("net")).alias("net_sales")))


SALES_BY_PERSIAN_MONTH_SQL = SALES_BASE_SQL + """
, p AS (
  SELECT *, 1 + (33 * n + 3) // 12053 AS py FROM (
    SELECT olx.*, CAST(order_date - DATE '1970-01-01' AS BIGINT) + 492268 AS n FROM olx)
),
q AS (SELECT *, n - (365 * (py - 1) + (8 * py + 21) // 33) AS k FROM p)
SELECT CAST(py AS INT) AS persian_year,
       CAST(CASE WHEN k < 186 THEN k // 31 + 1 ELSE (k - 6) // 30 + 1 END AS INT) AS persian_month,
       count(DISTINCT order_id) AS orders,
       CAST(coalesce(round(sum(net), 2), 0) AS DECIMAL(20,2)) AS net_sales
FROM q GROUP BY 1, 2
"""


def stockout_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent sales (orders dated 2019-10-03 to 2019-12-31) of products a store shows no
    usable stock for: a zero or NULL stock quantity, or no stock row at all."""
    src = _src(spark, source_dir)
    lines = report_lines(src, start=dt.date(2019, 10, 3))
    sold = lines.groupBy("store_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.count(F.lit(1)).alias("lines"))
    stocks = src("stocks").dropDuplicates(["store_id", "product_id"]).select(
        "store_id", "product_id", F.col("quantity").alias("stock"), F.lit(True).alias("_has"))
    joined = sold.join(stocks, ["store_id", "product_id"], "left")
    status = (F.when(F.col("_has").isNull(), "missing")
              .when(F.col("stock").isNull(), "null")
              .when(F.col("stock") == 0, "zero"))
    return (joined.select("store_id", "product_id", status.alias("stock_status"),
                          "units_sold", "lines")
            .where(F.col("stock_status").isNotNull()))


STOCKOUT_SALES_SQL = SALES_BASE_SQL.replace("DATE '2016-01-01'", "DATE '2019-10-03'") + """
, s AS (SELECT store_id, product_id, sum(quantity) AS units_sold, count(*) AS lines
        FROM ol GROUP BY ALL),
st AS (SELECT DISTINCT store_id, product_id, quantity FROM stocks)
SELECT s.store_id, s.product_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM st WHERE st.store_id = s.store_id
                             AND st.product_id = s.product_id) THEN 'missing'
            WHEN (SELECT max(quantity) FROM st WHERE st.store_id = s.store_id
                  AND st.product_id = s.product_id) IS NULL THEN 'null'
            ELSE 'zero' END AS stock_status,
       CAST(units_sold AS BIGINT) AS units_sold, lines
FROM s
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.store_id = s.store_id AND st.product_id = s.product_id
                  AND coalesce(st.quantity, 0) <> 0)
"""


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, discount and net amounts per discount rate and year; NULL rate is a group."""
    lines = report_lines(_src(spark, source_dir))
    g = money.gross()
    has = F.col("discount").isNotNull()
    return (lines.groupBy("discount", _year().alias("year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("long").alias("units"),
                 money.round_cents(F.sum(g)).alias("gross"),
                 F.when(F.max(has), money.round_cents(F.sum(F.col("discount") * g)))
                 .alias("discount_amount"),
                 F.when(F.max(has), money.round_cents(F.sum(g - F.col("discount") * g)))
                 .alias("net")))


DISCOUNT_IMPACT_SQL = SALES_BASE_SQL + """
SELECT discount, CAST(year(order_date) AS INT) AS year, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(list_price * quantity), 2) AS DECIMAL(20,2)) AS gross,
       CAST(round(sum(discount * list_price * quantity), 2) AS DECIMAL(20,2)) AS discount_amount,
       CAST(round(sum(list_price * quantity - discount * list_price * quantity), 2)
            AS DECIMAL(20,2)) AS net
FROM ol GROUP BY ALL
"""


def agg_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units and net income per store and product."""
    lines = report_lines(_src(spark, source_dir))
    return (lines.groupBy("store_id", "product_id", "order_date")
            .agg(F.sum("quantity").cast("long").alias("units"),
                 money.sum_cents(F.col("net")).alias("net_income")))


AGG_PRODUCT_SALES_SQL = SALES_BASE_SQL + """
SELECT store_id, product_id, order_date, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(round(sum(net), 2), 0) AS DECIMAL(20,2)) AS net_income
FROM ol GROUP BY ALL
"""


def agg_staff_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily partial sales totals per staff member: net, units, joined rows, mean rate.

    An order without lines keeps one joined row with NULL line values.
    """
    lines = report_lines(_src(spark, source_dir), keep_orders_without_lines=True)
    return (lines.groupBy("staff_id", "order_date")
            .agg(money.sum_cents(F.col("net")).alias("net_sale"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                 F.count(F.lit(1)).alias("row_count"),
                 money.mean_rate_cents(F.sum("discount"), F.count("discount"))
                 .alias("avg_discount")))


AGG_STAFF_SALES_SQL = SALES_BASE_SQL + """
SELECT staff_id, order_date,
       CAST(coalesce(round(sum(net), 2), 0) AS DECIMAL(20,2)) AS net_sale,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS row_count,
       CASE WHEN count(discount) > 0 THEN CAST(
         ((2 * CAST(sum(discount) * 100 AS BIGINT) + count(discount)) // (2 * count(discount)))
         / 100 AS DECIMAL(4,2)) END AS avg_discount
FROM olx GROUP BY ALL
"""


def order_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money for each order line, each amount rounded to cents separately; repeats kept."""
    items = _src(spark, source_dir)("order_items")
    amounts = money.line_amounts()
    return items.select("order_id", "item_id", "product_id",
                        *[amounts[c].cast(money.CENTS).alias(c)
                          for c in ("gross", "discount_amount", "net")])


ORDER_LINE_AMOUNTS_SQL = """
SELECT order_id, item_id, product_id,
       CAST(list_price * quantity AS DECIMAL(20,2)) AS gross,
       CAST(round(discount * list_price * quantity, 2) AS DECIMAL(20,2)) AS discount_amount,
       CAST(round(list_price * quantity - discount * list_price * quantity, 2)
            AS DECIMAL(20,2)) AS net
FROM order_items
"""


def order_edit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders sent more than once, with what the later versions changed."""
    versions = _src(spark, source_dir)("store_orders").dropDuplicates()
    agg = (versions.groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("versions"),
                F.min("recorded_at").alias("first_recorded"),
                F.max("recorded_at").alias("last_recorded"),
                (F.countDistinct("required_date") > 1).alias("required_date_changed"),
                (F.countDistinct("staff_id") > 1).alias("staff_changed")))
    return agg.where("versions >= 2").select(
        "order_id", "versions", "first_recorded", "last_recorded", "required_date_changed",
        "staff_changed",
        F.datediff(F.to_date("last_recorded"), F.to_date("first_recorded"))
        .cast("int").alias("lag_days"))


ORDER_EDIT_AUDIT_SQL = """
SELECT order_id, count(*) AS versions, min(recorded_at) AS first_recorded,
       max(recorded_at) AS last_recorded,
       count(DISTINCT required_date) > 1 AS required_date_changed,
       count(DISTINCT staff_id) > 1 AS staff_changed,
       CAST(CAST(max(recorded_at) AS DATE) - CAST(min(recorded_at) AS DATE) AS INT) AS lag_days
FROM (SELECT DISTINCT * FROM store_orders) GROUP BY order_id HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- staff

def manager_team_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales of each manager's direct reports in the latest staff extract."""
    src = _src(spark, source_dir)
    staffs = extract_on(src("staffs"), REPORT_END).where(F.col("manager_id").isNotNull())
    team = staffs.select("staff_id", "manager_id").dropDuplicates()
    lines = report_lines(src)
    per_staff = lines.groupBy("staff_id").agg(F.sum("net").alias("raw"))
    joined = team.join(per_staff, "staff_id", "left")
    return joined.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        money.sum_cents(F.col("raw")).alias("team_net_sales"))


MANAGER_TEAM_SALES_SQL = SALES_BASE_SQL + """
, t AS (SELECT DISTINCT staff_id, manager_id FROM staffs
        WHERE extracted_on = DATE '2020-01-01' AND manager_id IS NOT NULL),
s AS (SELECT staff_id, sum(net) AS raw FROM ol GROUP BY staff_id)
SELECT manager_id, count(*) AS team_size,
       CAST(coalesce(round(sum(raw), 2), 0) AS DECIMAL(20,2)) AS team_net_sales
FROM t LEFT JOIN s USING (staff_id) GROUP BY manager_id
"""


# --------------------------------------------------------------------------- cards, services

def gift_card_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use counts per gift card against the number of uses the card allows."""
    src = _src(spark, source_dir)
    cards = src("gift_cards")
    first = cards.groupBy("id").agg(F.min(F.struct("extracted_on", "count")).alias("_f"))
    allowed = first.select("id", F.col("_f.count").alias("allowed"))
    uses = (src("gift_card_usages").dropDuplicates()
            .groupBy(F.col("card").alias("id"))
            .agg(F.count(F.lit(1)).alias("uses"),
                 F.countDistinct("customer").alias("customers"),
                 F.min("date").alias("first_use"), F.max("date").alias("last_use")))
    out = allowed.join(uses, "id", "left")
    n_uses = F.coalesce(F.col("uses"), F.lit(0))
    return out.select("id", n_uses.alias("uses"),
                      F.coalesce(F.col("customers"), F.lit(0)).alias("customers"),
                      "first_use", "last_use", "allowed",
                      F.when(F.col("allowed").isNotNull(), n_uses > F.col("allowed"))
                      .alias("over_used"))


GIFT_CARD_ACTIVITY_SQL = """
WITH a AS (SELECT id, arg_min(count, extracted_on) AS allowed FROM gift_cards GROUP BY id),
u AS (SELECT card AS id, count(*) AS uses, count(DISTINCT customer) AS customers,
             min(date) AS first_use, max(date) AS last_use
      FROM (SELECT DISTINCT * FROM gift_card_usages) GROUP BY card)
SELECT a.id, coalesce(uses, 0) AS uses, coalesce(customers, 0) AS customers, first_use,
       last_use, allowed, CASE WHEN allowed IS NOT NULL THEN coalesce(uses, 0) > allowed END
         AS over_used
FROM a LEFT JOIN u USING (id)
"""


def service_cost_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service visits, cost and customers per service type and month."""
    visits = (_src(spark, source_dir)("customer_services").dropDuplicates()
              .where(F.col("date").isNotNull()))
    return (visits.groupBy("type", F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,0)").alias("total_cost"),
                 F.avg(F.col("cost").cast("double")).alias("avg_cost")))


SERVICE_COST_BY_TYPE_MONTH_SQL = """
SELECT type, strftime(date, '%Y-%m') AS month, count(*) AS visits,
       count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(28,0)) AS total_cost,
       avg(CAST(cost AS DOUBLE)) AS avg_cost
FROM (SELECT DISTINCT * FROM customer_services) WHERE date IS NOT NULL GROUP BY ALL
"""


def service_cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service visits whose cost is more than five median absolute deviations from the
    median cost of their type.

    ``percentile`` is exact and keeps per-group value counts, so it aggregates partially
    on each executor before the shuffle even when one type holds most visits.
    """
    visits = (_src(spark, source_dir)("customer_services").dropDuplicates()
              .where(F.col("cost").isNotNull() & F.col("type").isNotNull()))
    medians = visits.groupBy("type").agg(
        F.percentile(F.col("cost").cast("double"), 0.5).alias("median_cost"))
    dev = visits.join(F.broadcast(medians), "type").withColumn(
        "_dev", F.abs(F.col("cost").cast("double") - F.col("median_cost")))
    mads = dev.groupBy("type").agg(F.percentile("_dev", 0.5).alias("mad"))
    flagged = dev.join(F.broadcast(mads), "type").where(
        (F.col("mad") > 0) & (F.col("_dev") > F.col("mad") * 5))
    return flagged.select("id", "customer_id", "type", "date", "cost", "median_cost", "mad")


SERVICE_COST_OUTLIERS_SQL = """
WITH v AS (SELECT DISTINCT * FROM customer_services WHERE cost IS NOT NULL AND type IS NOT NULL),
m AS (SELECT type, median(CAST(cost AS DOUBLE)) AS median_cost FROM v GROUP BY type),
d AS (SELECT v.*, m.median_cost, abs(CAST(cost AS DOUBLE) - m.median_cost) AS dev
      FROM v JOIN m USING (type)),
md AS (SELECT type, median(dev) AS mad FROM d GROUP BY type)
SELECT id, customer_id, type, date, cost, median_cost, mad
FROM d JOIN md USING (type) WHERE mad > 0 AND dev > 5 * mad
"""


# --------------------------------------------------------------------------- baskets

def product_pair_affinity(spark: SparkSession, source_dir: str, min_orders: int = 10) -> DataFrame:
    """Product pairs bought in the same order at least ``min_orders`` times: support count,
    confidence and lift.

    A pair can reach ``min_orders`` only if both products do, so baskets are first cut to
    products on at least ``min_orders`` orders (an exact pruning). Pairs are then formed by
    an equi-join of the baskets on ``order_id``; both sides come from the same exchange.
    """
    lines = report_lines(_src(spark, source_dir))
    baskets = lines.select("order_id", "product_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_product.where(F.col("n") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id",
                        "left_semi").repartition("order_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    total = baskets.agg(F.countDistinct("order_id")).first()[0]
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    out = pairs.join(na, "product_a").join(nb, "product_b")
    together = F.col("orders_together").cast("double")
    return out.select("product_a", "product_b", "orders_together",
                      (together / F.col("na")).alias("confidence"),
                      (together * F.lit(float(total)) / (F.col("na") * F.col("nb")).cast("double"))
                      .alias("lift"))


PRODUCT_PAIR_AFFINITY_SQL = SALES_BASE_SQL + """
, b AS (SELECT DISTINCT order_id, product_id FROM ol),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS total FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY ALL HAVING count(*) >= 10)
SELECT p.product_a, p.product_b, p.orders_together,
       p.orders_together / na.n AS confidence,
       p.orders_together * t.total / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b, t
"""
