"""Jobs that load the warehouse at the load dates and report on what the loads did.

Each job builds a fresh staging area and warehouse in its own folder under the session's
shared scratch folder (``spark.checkpoint.dir``), runs the loaders it needs at the load
dates in order, and returns a DataFrame over the written tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions import money
from spokehouse.operators.staging import high_water_mark
from spokehouse.plans.sales import distinct_lines, report_lines
from spokehouse.plans.warehouse import (EVENT_DATE_COLUMN, EXTRACT_TABLES, STAGED_SOURCES,
                                        WAREHOUSE_TABLES, WHOLE_TABLES, LoadOptions,
                                        RetailWarehouse, StopLoad, staged_name)
from spokehouse.schemas import EVENT_ID_COLUMN, STATE_COLUMNS
from spokehouse.session import new_run_folder
from spokehouse.sources.store import LOG_TABLE
from spokehouse.sources.tables import LOAD_DATES, MIN_DATE, REPORT_END, Source, first_versions

EVENT_TABLES = list(EVENT_DATE_COLUMN)


def open_warehouse(spark: SparkSession, source_dir: str, label: str, **options) -> RetailWarehouse:
    """A new, empty warehouse in a fresh folder, loading from ``source_dir``."""
    root = new_run_folder(spark, label)
    return RetailWarehouse(spark, root, Source(spark, source_dir), LoadOptions(**options))


def load_all(wh: RetailWarehouse, dates=LOAD_DATES) -> RetailWarehouse:
    for d in dates:
        wh.refresh(d)
    return wh


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- staging

def staged_event_rows(wh: RetailWarehouse) -> DataFrame:
    """(source_table, row_id, row_date, loaded_on) for every staged event row."""
    frames = []
    for name in EVENT_TABLES:
        if name not in wh.staged_sources():
            continue
        t = wh.table(staged_name(name))
        frames.append(t.select(F.lit(name).alias("source_table"),
                               F.col(EVENT_ID_COLUMN[name]).alias("row_id"),
                               F.col(EVENT_DATE_COLUMN[name]).alias("row_date"), "loaded_on"))
    return _union(frames)


def stage_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage orders, service visits and card uses by date window at each load date."""
    wh = load_all(open_warehouse(spark, source_dir, "stage-incremental", loaders=[],
                                 staged_sources=EVENT_TABLES))
    return staged_event_rows(wh)


def stage_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order lines only for the orders staged in the same load."""
    wh = load_all(open_warehouse(spark, source_dir, "stage-child-rows", loaders=[],
                                 staged_sources=["store_orders", "order_items"]))
    return wh.table(staged_name("order_items")).select(
        "order_id", "item_id", "product_id", "quantity", "list_price", "discount", "loaded_on")


def stage_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging of every extract and lookup table after the loads up to 2019-05-01: the
    previous load's rows are replaced by the latest extract."""
    tables = list(EXTRACT_TABLES) + list(WHOLE_TABLES)
    wh = open_warehouse(spark, source_dir, "stage-full-refresh", loaders=[],
                        staged_sources=tables)
    load_all(wh, [dt.date(2018, 9, 1), dt.date(2019, 5, 1)])
    frames = []
    for name in tables:
        t = wh.table(staged_name(name))
        first = t.columns[0]
        frames.append(t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.countDistinct(first).alias("key_count")))
    return _union(frames)


def high_water_mark_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next window start per staged event table after the loads through 2018-09-01."""
    wh = load_all(open_warehouse(spark, source_dir, "high-water-mark", loaders=[],
                                 staged_sources=EVENT_TABLES), LOAD_DATES[:5])
    frames = [high_water_mark(wh.table(staged_name(n)), EVENT_DATE_COLUMN[n], MIN_DATE)
              .select(F.lit(n).alias("table_name"), "last_date", "next_start")
              for n in EVENT_TABLES]
    return _union(frames)


def staging_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole staging run at 2019-05-01 after the loads through 2018-09-01: rows each
    staged table gained, and its size after the run."""
    wh = load_all(open_warehouse(spark, source_dir, "staging-update", loaders=[],
                                 staged_sources=STAGED_SOURCES), LOAD_DATES[:5])
    wh.refresh(dt.date(2019, 5, 1))
    run = wh.store.last_run().run
    frames = []
    for name in wh.staged_sources():
        t = wh.store.read(staged_name(name))
        if "batch" in t.columns:
            added = F.count(F.when(F.col("batch") == run, 1))
        else:
            added = F.count(F.lit(1))
        frames.append(t.agg(F.lit(name).alias("table_name"), added.alias("rows_added"),
                            F.count(F.lit(1)).alias("rows_after")))
    return _union(frames)


def late_rows_missed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows that arrived too late for any load window and so never reached staging."""
    wh = load_all(open_warehouse(spark, source_dir, "late-rows", loaders=[],
                                 staged_sources=EVENT_TABLES))
    src = wh.source
    cutoff = dt.datetime.combine(REPORT_END, dt.time())
    frames = []
    for name in EVENT_TABLES:
        date_col = EVENT_DATE_COLUMN[name]
        raw = src(name)
        rows = first_versions(raw) if name == "store_orders" else raw.dropDuplicates()
        rows = rows.where((F.col("recorded_at") < F.lit(cutoff))
                          & (F.col(date_col) >= F.lit(MIN_DATE))
                          & (F.col(date_col) < F.lit(REPORT_END)))
        staged = wh.table(staged_name(name))
        if name == "customer_services":
            cols = [c for c in raw.columns]
            cond = reduce(lambda a, b: a & b,
                          [rows[c].eqNullSafe(staged[c]) for c in cols])
            missed = rows.join(staged, cond, "left_anti")
        else:
            key = EVENT_ID_COLUMN[name]
            missed = rows.join(staged.select(key), key, "left_anti")
        frames.append(missed.select(
            F.lit(name).alias("source_table"), F.col(EVENT_ID_COLUMN[name]).alias("row_id"),
            F.col(date_col).alias("row_date"), "recorded_at",
            F.datediff(F.to_date("recorded_at"), F.col(date_col)).cast("int").alias("lag_days")))
    return _union(frames)


# --------------------------------------------------------------------------- dimensions

def _dimension(spark, source_dir, name, **options) -> DataFrame:
    wh = load_all(open_warehouse(spark, source_dir, name.replace("_", "-"), loaders=[name],
                                 **options))
    return wh.table(name)


def dim_customer_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after the seven loads (type 1)."""
    return _dimension(spark, source_dir, "dim_customer")


def dim_store_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension after the seven loads (type 1)."""
    return _dimension(spark, source_dir, "dim_store")


def dim_service_type_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service-type dimension after the seven loads (type 1), from the dated extracts of the
    lookup table: descriptions are overwritten, names stay as first loaded."""
    return _dimension(spark, source_dir, "dim_service_type")


def dim_gift_scd0(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gift card dimension after the seven loads (type 0)."""
    return _dimension(spark, source_dir, "dim_gift")


def dim_product_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after the seven loads (type 2)."""
    return _dimension(spark, source_dir, "dim_product")


def dim_product_scd2_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension where a product deleted at the source never returns."""
    return _dimension(spark, source_dir, "dim_product", reopen_returning_products=False)


def dim_staff_scd3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff dimension after the seven loads (type 3 on the phone)."""
    return _dimension(spark, source_dir, "dim_staff")


def dim_staff_scd3_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff dimension where a staff member missing from the source loses the phone."""
    return _dimension(spark, source_dir, "dim_staff", absent_staff_phone_null=True)


def dimension_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension and load date: keys inserted, rows changed and versions closed."""
    names = ["dim_customer", "dim_store", "dim_staff", "dim_gift", "dim_product"]
    wh = load_all(open_warehouse(spark, source_dir, "dimension-changes", loaders=names))
    run_dates = {r.run: r.load_date for r in wh.store.runs}
    keys = {"dim_customer": "customer_id", "dim_store": "store_id", "dim_staff": "staff_id",
            "dim_gift": "id", "dim_product": "product_code"}
    frames = []
    for name in names:
        previous = ""
        for table, run, generation in wh.store.history:
            if table != name:
                continue
            before = wh.store.read_generation(name, previous)
            after = wh.store.read_generation(name, generation)
            frames.append(_generation_changes(name, keys[name], before, after)
                          .withColumn("load_date", F.lit(run_dates[run])))
            previous = generation
    return _union(frames).select("dimension", "load_date", "inserted", "changed", "closed")


def _generation_changes(name: str, key: str, before: DataFrame, after: DataFrame) -> DataFrame:
    values = [c for c in before.columns if c != key]
    b = before.select(key, F.struct(*values).alias("_b"))
    a = after.select(key, F.struct(*values).alias("_a"))
    j = a.join(b, key, "left")
    inserted = F.count(F.when(F.col("_b").isNull(), 1))
    if name == "dim_product":
        changed = F.lit(0).cast("long")
        closed = F.count(F.when(F.col("_b.current_flag") & ~F.col("_a.current_flag"), 1))
    else:
        changed = F.count(F.when(F.col("_b").isNotNull() & ~F.col("_a").eqNullSafe(F.col("_b")), 1))
        closed = F.lit(0).cast("long")
    return j.agg(F.lit(name).alias("dimension"), inserted.cast("long").alias("inserted"),
                 changed.cast("long").alias("changed"), closed.cast("long").alias("closed"))


def lookup_current_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current product code of every product id sold, NULL if it has none."""
    dim = dim_product_scd2(spark, source_dir)
    sold = Source(spark, source_dir)("order_items").select("product_id").distinct()
    current = dim.where("current_flag").select(F.col("product_src_id").alias("product_id"),
                                                "product_code")
    return sold.join(current, "product_id", "left")


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's list-price history with validity intervals and price changes."""
    dim = dim_product_scd2(spark, source_dir)
    w = Window.partitionBy("product_src_id").orderBy("start_date", "product_code")
    return dim.select(
        "product_src_id", F.row_number().over(w).cast("int").alias("version_no"), "list_price",
        F.col("start_date").alias("valid_from"), F.col("finish_date").alias("valid_to"),
        (F.col("list_price") - F.lag("list_price").over(w)).cast("decimal(11,2)")
        .alias("price_change"))


def fact_order_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with the product version valid on its order date.

    The versions of a product are gathered into one small sorted array per product, so a
    line picks its version with array functions instead of joining to every version.
    """
    src = Source(spark, source_dir)
    dim = dim_product_scd2(spark, source_dir)
    versions = dim.groupBy(F.col("product_src_id").alias("product_id")).agg(
        F.array_sort(F.collect_list(F.struct("start_date", "finish_date", "product_code")))
        .alias("_v"))
    from spokehouse.sources.tables import latest_versions
    orders = latest_versions(src("store_orders")).select("order_id", "order_date")
    lines = orders.join(distinct_lines(src("order_items")), "order_id").select(
        "order_id", "item_id", "product_id", F.col("order_date").alias("ordered_date"))
    joined = lines.join(versions, "product_id", "left")
    d = F.col("ordered_date")
    valid = F.filter("_v", lambda v: (v["start_date"] <= d)
                     & (v["finish_date"].isNull() | (d < v["finish_date"])))
    later = F.filter("_v", lambda v: v["start_date"] > d)
    code = F.coalesce(F.get(valid, 0)["product_code"], F.get(later, 0)["product_code"])
    return joined.select("order_id", "item_id", "product_id", "ordered_date",
                         F.when(F.size("_v") > 0, code).alias("product_code"))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per customer of the customer dimension: orders, net spend, last
    order, service visits and cost, and gift card uses."""
    src = Source(spark, source_dir)
    dim = dim_customer_scd1(spark, source_dir).select("customer_id", "email")
    lines = report_lines(src, keep_orders_without_lines=True)
    orders = lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        money.sum_cents(F.col("net")).alias("net_spend"),
        F.max("order_date").alias("last_order_date"))
    visits = src("customer_services").dropDuplicates().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("service_visits"),
        F.sum("cost").alias("service_cost"))
    uses = src("gift_card_usages").dropDuplicates().groupBy(
        F.col("customer").alias("customer_id")).agg(F.count(F.lit(1)).alias("card_uses"))
    out = dim.join(orders, "customer_id", "left").join(visits, "customer_id", "left").join(
        uses, "customer_id", "left")
    return out.select(
        "customer_id", "email", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("net_spend", F.lit(0).cast(money.CENTS)).alias("net_spend"),
        "last_order_date", F.coalesce("service_visits", F.lit(0)).alias("service_visits"),
        F.coalesce("service_cost", F.lit(0)).cast("decimal(28,0)").alias("service_cost"),
        F.coalesce("card_uses", F.lit(0)).alias("card_uses"))


# --------------------------------------------------------------------------- facts

def _fact(spark, source_dir, name, **options) -> DataFrame:
    wh = load_all(open_warehouse(spark, source_dir, name.replace("_", "-"), loaders=[name],
                                 **options))
    return wh.table(name).drop(*STATE_COLUMNS.get(name, ()))


def fact_order_transactional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line transaction fact after the seven loads."""
    return _fact(spark, source_dir, "fact_order_transactional")


def fact_order_transactional_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact loaded up to the fixed cut-off 2018-06-01 at every load."""
    return _fact(spark, source_dir, "fact_order_transactional",
                 order_fact_cutoff=dt.date(2018, 6, 1))


def fact_service_transactional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service-visit transaction fact after the seven loads."""
    return _fact(spark, source_dir, "fact_service_transactional")


def fact_gift_factless(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factless card-use fact after the seven loads."""
    return _fact(spark, source_dir, "fact_customer_gift_card_factless")


def fact_gift_factless_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card-use fact with card and customer swapped, as a positional insert leaves them."""
    return _fact(spark, source_dir, "fact_customer_gift_card_factless", legacy_gift_binding=True)


def fact_product_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily stock and sales snapshot after the seven loads."""
    return _fact(spark, source_dir, "fact_product_daily")


def fact_staff_accumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime staff sales totals after the seven loads."""
    return _fact(spark, source_dir, "fact_staff_sale_accumulative")


def fact_staff_accumulative_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime staff totals with the original loader's rate formula."""
    return _fact(spark, source_dir, "fact_staff_sale_accumulative", legacy_staff_rate=True)


def net_sales_by_store_brand_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales by store, brand and month from the order fact and the product dimension."""
    wh = load_all(open_warehouse(spark, source_dir, "net-sales",
                                 loaders=["fact_order_transactional"]))
    fact = wh.table("fact_order_transactional").where(F.col("product_code").isNotNull())
    dim = wh.table("dim_product").select("product_code", "brand_name")
    joined = fact.join(dim, "product_code")
    return joined.groupBy("store_id", "brand_name",
                          F.date_format("ordered_date", "yyyy-MM").alias("month")).agg(
        F.coalesce(F.sum("sale_income_with_discount"), F.lit(0)).cast(money.CENTS)
        .alias("net_sales"),
        F.sum("product_count").cast("long").alias("units"),
        F.count(F.lit(1)).alias("lines"))


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales of the order fact against the daily snapshot, and the gap."""
    wh = load_all(open_warehouse(spark, source_dir, "reconciliation",
                                 loaders=["fact_order_transactional", "fact_product_daily"]))
    orders = wh.table("fact_order_transactional").groupBy(
        F.date_format("ordered_date", "yyyy-MM").alias("month")).agg(
        F.sum("sale_income_with_discount").alias("o"))
    snap = wh.table("fact_product_daily").groupBy(
        F.date_format("date", "yyyy-MM").alias("month")).agg(F.sum("sale_income").alias("s"))
    j = orders.join(snap, "month", "full_outer")
    zero = F.lit(0).cast(money.CENTS)
    o = F.coalesce(F.col("o").cast(money.CENTS), zero)
    s = F.coalesce(F.col("s").cast(money.CENTS), zero)
    return j.select("month", o.alias("order_fact_net"), s.alias("snapshot_net"),
                    (o - s).cast(money.CENTS).alias("gap"))


# --------------------------------------------------------------------------- whole loads

def _row_counts(wh: RetailWarehouse) -> DataFrame:
    return _union([wh.table(t).agg(F.lit(t).alias("table_name"),
                                   F.count(F.lit(1)).alias("row_count"))
                   for t in WAREHOUSE_TABLES])


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load at the seven load dates on an empty warehouse: rows per table."""
    return _row_counts(load_all(open_warehouse(spark, source_dir, "warehouse-refresh")))


def warehouse_reset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load at the seven dates, reset, reload at 2020-01-01: rows per table after each."""
    wh = load_all(open_warehouse(spark, source_dir, "warehouse-reset"))
    wh.reset()
    tables = WAREHOUSE_TABLES + [LOG_TABLE]
    after_reset = {t: (wh.store.logs() if t == LOG_TABLE else wh.table(t)).count()
                   for t in tables}
    wh.refresh(LOAD_DATES[-1])
    frames = [(wh.store.logs() if t == LOG_TABLE else wh.table(t)).agg(
        F.lit(t).alias("table_name"), F.lit(after_reset[t]).cast("long").alias("rows_after_reset"),
        F.count(F.lit(1)).alias("rows_after_reload")) for t in tables]
    return _union(frames)


def load_restart(spark: SparkSession, source_dir: str, stop_after: str = "fact_order_transactional"
                 ) -> DataFrame:
    """Stop the 2020-01-01 load after a loader's write, rerun it: rows per table."""
    wh = load_all(open_warehouse(spark, source_dir, "load-restart"), LOAD_DATES[:-1])
    wh.stop_after = stop_after
    try:
        wh.refresh(LOAD_DATES[-1])
    except StopLoad:
        pass
    wh.stop_after = None
    wh.refresh(LOAD_DATES[-1])
    return _row_counts(wh)


def audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit rows of a full load at the seven dates: loader, load date and status."""
    wh = load_all(open_warehouse(spark, source_dir, "audit-log"))
    frame = wh.store.journal()
    logs = frame.where((F.col("kind") == "log")
                       & (F.col("generation") == F.lit(wh.store.generation(LOG_TABLE))))
    return logs.select(F.trim("table_name").alias("table_name"), "load_date", "status").distinct()


# --------------------------------------------------------------------------- statements
# What the loads must produce, stated over the source extracts without any replay: they
# check the load-by-load jobs above.

DIM_CUSTOMER_SCD1_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_on) AS a,
                  row_number() OVER (PARTITION BY customer_id ORDER BY extracted_on DESC) AS z
           FROM customers)
SELECT f.customer_id, f.first_name, f.last_name, l.phone, l.email, l.street, l.city, l.state,
       l.zip_code
FROM r f JOIN r l ON l.customer_id = f.customer_id AND l.z = 1 WHERE f.a = 1
"""

DIM_STORE_SCD1_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY extracted_on) AS a,
                  row_number() OVER (PARTITION BY store_id ORDER BY extracted_on DESC) AS z
           FROM stores)
SELECT f.store_id, f.store_name, l.phone, l.email, l.street, l.city, l.state, l.zip_code
FROM r f JOIN r l ON l.store_id = f.store_id AND l.z = 1 WHERE f.a = 1
"""

DIM_GIFT_SCD0_SQL = """
SELECT id, gift_code, amount, count FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_on) AS a FROM gift_cards)
WHERE a = 1
"""

_STAFF_SCD3_TAIL = """
, seq AS (SELECT *, lag(phone) OVER w AS prev_phone, row_number() OVER w AS rn FROM s
          WINDOW w AS (PARTITION BY staff_id ORDER BY extracted_on)),
chg AS (SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY extracted_on DESC) AS r2
        FROM seq WHERE rn = 1 OR phone IS DISTINCT FROM prev_phone)
SELECT f.staff_id, f.first_name, f.last_name, f.email, f.active, f.store_id, f.manager_id,
       f.mf AS manager_first_name, f.ml AS manager_last_name,
       CASE WHEN c.rn = 1 THEN NULL ELSE c.prev_phone END AS original_phone,
       c.extracted_on AS effective_date, c.phone AS current_phone
FROM seq f JOIN chg c ON c.staff_id = f.staff_id AND c.r2 = 1
WHERE f.rn = 1
"""

DIM_STAFF_SCD3_SQL = """
WITH s AS (SELECT st.*, m.first_name AS mf, m.last_name AS ml FROM staffs st
           LEFT JOIN staffs m ON m.staff_id = st.manager_id AND m.extracted_on = st.extracted_on)
""" + _STAFF_SCD3_TAIL

DIM_STAFF_SCD3_LEGACY_SQL = """
WITH d AS (SELECT DISTINCT extracted_on AS d FROM staffs),
f0 AS (SELECT staff_id, min(extracted_on) AS f FROM staffs GROUP BY staff_id),
present AS (SELECT st.*, m.first_name AS mf, m.last_name AS ml FROM staffs st
            LEFT JOIN staffs m ON m.staff_id = st.manager_id AND m.extracted_on = st.extracted_on),
s AS (SELECT f0.staff_id, d.d AS extracted_on, p.first_name, p.last_name, p.email, p.active,
             p.store_id, p.manager_id, p.mf, p.ml, p.phone
      FROM f0 JOIN d ON d.d >= f0.f
      LEFT JOIN present p ON p.staff_id = f0.staff_id AND p.extracted_on = d.d)
""" + _STAFF_SCD3_TAIL

_PRODUCT_VERSIONS = """
WITH ld AS (SELECT d, CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS k
            FROM (SELECT DISTINCT extracted_on AS d FROM products)),
src AS (SELECT p.product_id, p.product_name, p.brand_id, b.brand_name, p.category_id,
               c.category_name, p.model_year, p.list_price, ld.k, ld.d
        FROM products p JOIN brands b USING (brand_id) JOIN categories c USING (category_id)
        JOIN ld ON ld.d = p.extracted_on),
m AS (SELECT *, lag(k) OVER w AS pk, lag(list_price) OVER w AS pp, row_number() OVER w AS rn
      FROM src WINDOW w AS (PARTITION BY product_id ORDER BY k)),
f AS (SELECT *, CASE WHEN rn = 1 OR pk <> k - 1 OR list_price IS DISTINCT FROM pp THEN 1 ELSE 0
                END AS brk,
             CASE WHEN rn > 1 AND pk <> k - 1 THEN 1 ELSE 0 END AS gap FROM m),
v AS (SELECT *, sum(brk) OVER (PARTITION BY product_id ORDER BY k) AS vid,
             sum(gap) OVER (PARTITION BY product_id ORDER BY k) AS island FROM f),
e AS (SELECT product_id, vid, max(k) AS k1 FROM v GROUP BY ALL),
mk AS (SELECT max(k) AS km FROM ld),
s AS (SELECT v.*, e.k1 FROM v JOIN e USING (product_id, vid) WHERE v.brk = 1 {keep})
SELECT CAST(row_number() OVER (ORDER BY s.k, s.product_id) AS BIGINT) AS product_code,
       s.product_id AS product_src_id, s.product_name, s.brand_id, s.brand_name, s.category_id,
       s.category_name, s.model_year, s.list_price, s.d AS start_date,
       CASE WHEN s.k1 < mk.km THEN (SELECT d FROM ld WHERE ld.k = s.k1 + 1) END AS finish_date,
       s.k1 = mk.km AS current_flag
FROM s, mk
"""

DIM_PRODUCT_SCD2_SQL = _PRODUCT_VERSIONS.replace("{keep}", "")
DIM_PRODUCT_SCD2_LEGACY_SQL = _PRODUCT_VERSIONS.replace("{keep}", "AND v.island = 0")
