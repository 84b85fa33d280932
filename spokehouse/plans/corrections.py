"""Corrections of a loaded warehouse: late and edited rows, erased customers, replaced copies.

Loads only ever add the rows of their date window. What arrives too late for it, or is edited afterwards,
is brought in here. Each correction writes first and commits once, so a stopped one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import money
from spokehouse.operators import facts
from spokehouse.operators.staging import in_window
from spokehouse.plans.replays import load_all, open_warehouse
from spokehouse.plans.warehouse import (EVENT_DATE_COLUMN, EVENT_FACTS, STAGED_SOURCES, WAREHOUSE_TABLES,
                                        RetailWarehouse, order_fact_columns, staged_name)
from spokehouse.schemas import SOURCE_SCHEMAS
from spokehouse.session import new_run_folder
from spokehouse.sources.store import FINISHED, STARTED, Run
from spokehouse.sources.tables import latest_versions, recorded_before

ORDERS, LINES = staged_name("store_orders"), staged_name("order_items")


def begin(wh: RetailWarehouse, name: str) -> Run:
    """Start a correction of what the last load left, with a log row."""
    last = wh.store.last_run()
    if last is None or not last.finished:
        raise RuntimeError("a correction needs a finished load")
    run, opening = wh.store.begin_run(last.load_date)
    # The run ends at once for the loader, which must not take a stopped correction for a stopped load.
    end = {"kind": "run_end", "run": run.run, "load_date": run.load_date}
    wh.store.commit([*opening, end, wh.store.log_entry(run, name, STARTED, wh.options.clock())])
    return run


def finish(wh: RetailWarehouse, name: str, run: Run, entries: list[dict]) -> None:
    wh.store.commit([*entries, wh.store.log_entry(run, name, FINISHED, wh.options.clock())])


# --------------------------------------------------------------------------- late and edited rows

def complete_rows(wh: RetailWarehouse, name: str, run: Run) -> DataFrame:
    """All rows of an event table that staging would hold if none had come late."""
    raw = wh.source(name)
    seen = raw.where(recorded_before(raw, run.load_date))
    seen = latest_versions(seen) if name == "store_orders" else wh.without_erased(name, seen.dropDuplicates(), run.load_date)
    return seen.where(in_window(EVENT_DATE_COLUMN[name], wh.options.min_date, run.load_date))


def add_missed_events(wh: RetailWarehouse, table: str, run: Run) -> list[dict]:
    """Stage the visits or card uses that no load saw, and add them to their fact."""
    source = EVENT_FACTS[table]
    staged, columns = staged_name(source), SOURCE_SCHEMAS[source].fieldNames()
    missed = complete_rows(wh, source, run).select(columns).subtract(wh.table(staged).select(columns))
    entries = wh.store.write_batch(staged, missed.withColumn("loaded_on", F.lit(run.load_date)), run)
    missed = wh.store.read_batch(staged, run, entries)
    return entries + wh.store.write_batch(table, facts.event_fact(missed, wh.event_columns(table)), run)


def correct_orders(wh: RetailWarehouse, run: Run) -> list[dict]:
    """Stage missed lines and the latest versions of orders, and correct the facts that rest on them.

    Orders that are new, edited or have new lines are *affected*. Only months with affected orders are
    written anew. There, rows of other orders are copied as they are.
    """
    spark, store = wh.spark, wh.store
    folder = new_run_folder(spark, "backfill")
    columns = SOURCE_SCHEMAS["store_orders"].fieldNames()
    complete_rows(wh, "store_orders", run).select(columns).write.parquet(f"{folder}/orders")
    orders, staged = spark.read.parquet(f"{folder}/orders"), wh.table(ORDERS)

    raw = wh.source("order_items")
    names = raw.columns
    lines = raw.where(recorded_before(raw, run.load_date)).join(orders.select("order_id"), "order_id", "left_semi").select(names)
    missed = lines.subtract(wh.table(LINES).select(names))
    entries = store.write_batch(LINES, missed.withColumn("loaded_on", F.lit(run.load_date)), run)
    missed = store.read_batch(LINES, run, entries).select(names)

    versions = orders.select("order_id", F.struct(*columns).alias("new")).join(
        staged.select("order_id", F.struct(*columns).alias("old")), "order_id", "full_outer")
    changed = versions.where(~F.col("new").eqNullSafe(F.col("old")))
    extended = versions.join(missed.select("order_id"), "order_id", "left_semi")
    both = changed.unionByName(extended).select("order_id", F.explode(F.array("old", "new")).alias("v")).where("v IS NOT NULL")
    both.select("order_id", "v.staff_id", "v.order_date", F.date_format("v.order_date", "yyyy-MM").alias("month")).distinct(
        ).write.parquet(f"{folder}/affected")
    affected = spark.read.parquet(f"{folder}/affected")
    months = sorted(row[0] for row in affected.select("month").distinct().collect())
    if not months:
        return entries

    first_loaded = staged.select("order_id", "loaded_on")
    month = F.date_format("order_date", "yyyy-MM")
    in_months = orders.withColumn("order_month", month).where(F.col("order_month").isin(months))
    corrected = in_months.join(first_loaded, "order_id", "left").withColumn(
        "loaded_on", F.coalesce("loaded_on", F.lit(run.load_date)))
    entries += store.replace_months(ORDERS, corrected, months, run)

    all_lines = wh.table(LINES).select(names).unionByName(missed)
    entries += _order_fact(wh, run, in_months, all_lines, affected, months)
    entries += _snapshot(wh, run, in_months, all_lines, months)
    return entries + _staff_totals(wh, run, staged, orders, all_lines, affected)


def _order_fact(wh: RetailWarehouse, run: Run, orders: DataFrame, lines: DataFrame, affected: DataFrame,
                months: list[str]) -> list[dict]:
    """Rows of affected orders are built anew; a line that was there keeps its product code."""
    stored = wh.store.read("fact_order_transactional").where(F.col("ordered_month").isin(months))
    ids = affected.select("order_id").distinct()
    kept = stored.join(ids, "order_id", "left_anti").drop("batch")
    known = stored.join(ids, "order_id", "left_semi").groupBy("order_id", "product_id").agg(
        F.max("product_code").alias("known_code"), F.lit(True).alias("known"))
    current = wh.table("dim_product").where("current_flag").select(
        F.col("product_src_id").alias("product_id"), F.col("product_code").alias("current_code"))
    rows = facts.order_lines_fact(orders.join(ids, "order_id", "left_semi").drop("recorded_at"), lines.drop("recorded_at"))
    rows = rows.join(known, ["order_id", "product_id"], "left").join(current, "product_id", "left")
    code = F.when(F.col("known"), F.col("known_code")).otherwise(F.col("current_code"))
    built = order_fact_columns(rows.withColumn("product_code", code))
    return wh.store.replace_months("fact_order_transactional", kept.unionByName(built), months, run)


def _snapshot(wh: RetailWarehouse, run: Run, orders: DataFrame, lines: DataFrame, months: list[str]) -> list[dict]:
    """The sales of every day in the months, counted again; stock levels and product codes stay."""
    products = wh.table("dim_product").select("product_code", F.col("product_src_id").alias("product_id"))
    sold = orders.select("order_id", "store_id", F.col("order_date").alias("day")).join(
        lines, "order_id").withColumn("_net", money.net())
    daily = sold.groupBy("store_id", "product_id", "day").agg(
        F.sum("quantity").cast("long").alias("sale_count"), money.round_cents(F.sum("_net")).alias("sale_income"))
    by_month = daily.groupBy("store_id", "product_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct("sale_count", "sale_income")))).alias("counted"))
    stored = wh.store.read("fact_product_daily").where(F.col("month").isin(months)).drop("batch")
    counted = stored.join(products, "product_code", "left").join(by_month, ["store_id", "product_id", "month"], "left")
    counted = counted.withColumn("by_day", F.map_filter("counted", lambda day, _: day.between(F.col("date"), F.col("until"))))
    return wh.store.replace_months("fact_product_daily", counted, months, run)


def _staff_totals(wh: RetailWarehouse, run: Run, staged: DataFrame, orders: DataFrame, lines: DataFrame,
                  affected: DataFrame) -> list[dict]:
    """Take back the old totals of the days on which a member's orders changed, and add the new ones."""
    days = affected.select("staff_id", "order_date").distinct()

    def partials(of: DataFrame, with_lines: DataFrame) -> DataFrame:
        return facts.staff_daily_partials(of.join(days, ["staff_id", "order_date"], "left_semi").select(
            "order_id", "staff_id", "order_date"), with_lines.drop("recorded_at"))

    before = partials(staged, wh.table(LINES).drop("loaded_on"))
    taken_back = before.select("staff_id", "order_date", "rate", *[
        (-F.col(c)).alias(c) for c in ("sale", "units", "rows", "discount_sum", "discount_count")])
    merged = facts.accumulate_staff(wh.table("fact_staff_sale_accumulative"),
                                    partials(orders, lines).unionByName(taken_back))
    return wh.store.write_generation("fact_staff_sale_accumulative",
                                     merged.where("total_registered_order_count > 0"), run)


def backfill(wh: RetailWarehouse) -> None:
    """Correct staging and facts to what the loads would have given if every row recorded before the last
    load date had come in time, with each order in its latest version.

    Facts that are right stay as they are. A second run changes nothing, and the next load goes on after
    the last load date as before. Staff discount rates are merged as means over lines.
    """
    with wh.store.load():
        run = begin(wh, "warehouse_backfill")
        entries = [e for table in EVENT_FACTS for e in add_missed_events(wh, table, run)]
        finish(wh, "warehouse_backfill", run, entries + correct_orders(wh, run))


def monthly_facts(wh: RetailWarehouse) -> DataFrame:
    """Rows and amount per month of the facts that copy staged rows."""
    amounts = {"fact_order_transactional": ("ordered_date", F.sum("sale_income_with_discount")),
               "fact_service_transactional": ("date", F.sum("service_cost")),
               "fact_customer_gift_card_factless": ("date", F.lit(0))}
    found = None
    for table, (day, amount) in amounts.items():
        part = wh.table(table).groupBy(F.date_format(day, "yyyy-MM").alias("month")).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.coalesce(amount, F.lit(0)).cast("decimal(28,2)").alias("amount"))
        found = part if found is None else found.unionByName(part)
    return found


def warehouse_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load at the seven dates, correct the facts for late and edited rows, and compare each month."""
    wh = load_all(open_warehouse(spark, source_dir, "warehouse-backfill"))
    before = monthly_facts(wh)
    backfill(wh)
    both = before.select("table_name", "month", F.col("rows").alias("rows_before"), F.col("amount").alias("amount_before")).join(
        monthly_facts(wh).select("table_name", "month", F.col("rows").alias("rows_after"), F.col("amount").alias("amount_after")),
        ["table_name", "month"], "full_outer")
    return both.na.fill(0, ["rows_before", "rows_after"]).select(
        "table_name", "month", "rows_before", "rows_after", *[
            F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("amount_before", "amount_after")])


# --------------------------------------------------------------------------- erased customers

def erase_customers(wh: RetailWarehouse) -> None:
    """Erase the personal data of all customers that the last extract no longer holds.

    Their dimension rows keep only the id, and their staged visits lose the description. The register
    ``erased_customers`` says who was erased, when, and how many descriptions went; later loads and
    corrections apply it to visits that come late. Older copies that this session wrote are deleted.
    """
    with wh.store.load():
        run = begin(wh, "customer_erasure")
        dim = wh.table("dim_customer")
        folder = new_run_folder(wh.spark, "erasure")
        dim.join(wh.table(staged_name("customers")), "customer_id", "left_anti").select("customer_id").write.parquet(folder)
        gone = wh.spark.read.parquet(folder).withColumn("_gone", F.lit(True))
        stays = F.col("_gone").isNull()
        erased = dim.join(gone, "customer_id", "left").select(
            "customer_id", *[F.when(stays, F.col(c)).alias(c) for c in dim.columns[1:]])
        entries = wh.store.write_generation("dim_customer", erased, run)

        visits = wh.store.read(staged_name("customer_services"))
        cleared = visits.join(gone, "customer_id", "left").withColumn("description", F.when(stays, F.col("description")))
        entries += wh.store.rewrite_batches(staged_name("customer_services"), cleared, run)

        counts = visits.where("description IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("visits_cleared"))
        now = gone.join(counts, "customer_id", "left").select(
            "customer_id", F.lit(run.load_date).alias("erased_on"), F.coalesce("visits_cleared", F.lit(0)).alias("visits_cleared"))
        register = wh.table("erased_customers").unionByName(now).groupBy("customer_id").agg(
            F.min("erased_on").alias("erased_on"), F.sum("visits_cleared").alias("visits_cleared"))
        entries += wh.store.write_generation("erased_customers", register, run)
        finish(wh, "customer_erasure", run, entries)
    wh.store.clean_up()


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after the seven loads and the erasure of customers deleted at the source."""
    wh = load_all(open_warehouse(spark, source_dir, "customer-erasure", loaders=["dim_customer"],
                                 staged_sources=["customers", "customer_services"]))
    erase_customers(wh)
    erased = wh.table("erased_customers").select("customer_id", "visits_cleared", F.lit(True).alias("erased"))
    return wh.table("dim_customer").join(erased, "customer_id", "left").select(
        *wh.table("dim_customer").columns, F.coalesce("erased", F.lit(False)).alias("erased"),
        F.coalesce("visits_cleared", F.lit(0)).alias("visits_cleared"))


# --------------------------------------------------------------------------- replaced copies

def warehouse_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load at the seven dates and delete replaced copies: rows that each table holds and rows on disk."""
    wh = load_all(open_warehouse(spark, source_dir, "warehouse-cleanup"))
    wh.store.clean_up()
    found = None
    for name, table in [*[(t, t) for t in WAREHOUSE_TABLES], *[(s, staged_name(s)) for s in STAGED_SOURCES]]:
        held = wh.table(table).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        row = held.crossJoin(wh.store.rows_stored(table))  # one row each
        found = row if found is None else found.unionByName(row)
    return found


# What the facts must hold after a backfill, stated over the source tables without any load.
COMPLETE_FACTS_SQL = """
WITH o AS (SELECT * FROM store_orders WHERE recorded_at < '2020-01-01'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) = 1),
l AS (SELECT DISTINCT * FROM order_items WHERE recorded_at < '2020-01-01'),
f AS (SELECT 'fact_order_transactional' AS table_name, order_date AS date,
             round(list_price * quantity - discount * list_price * quantity, 2) AS amount
      FROM o LEFT JOIN l USING (order_id)
      UNION ALL SELECT 'fact_service_transactional', date, cost
      FROM (SELECT DISTINCT * FROM customer_services WHERE recorded_at < '2020-01-01')
      UNION ALL SELECT 'fact_customer_gift_card_factless', date, 0
      FROM (SELECT DISTINCT * FROM gift_card_usages WHERE recorded_at < '2020-01-01'))
SELECT table_name, strftime(date, '%Y-%m') AS month, count(*) AS rows_after,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_after
FROM f WHERE date >= '2016-01-01' AND date < '2020-01-01' GROUP BY ALL
"""

COMPLETE_STAFF_TOTALS_SQL = """
WITH o AS (SELECT * FROM store_orders WHERE recorded_at < '2020-01-01'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) = 1),
l AS (SELECT DISTINCT * FROM order_items WHERE recorded_at < '2020-01-01'),
d AS (SELECT staff_id, order_date, coalesce(round(sum(list_price * quantity * (1 - discount)), 2), 0) AS sale,
             coalesce(sum(quantity), 0) AS units, count(*) AS n
      FROM o LEFT JOIN l USING (order_id)
      WHERE order_date >= '2016-01-01' AND order_date < '2020-01-01' GROUP BY ALL)
SELECT staff_id, CAST(sum(sale) AS DECIMAL(20,2)) AS total_sale, CAST(sum(units) AS BIGINT) AS total_sold_item_count,
       CAST(sum(n) AS BIGINT) AS total_registered_order_count
FROM d GROUP BY staff_id
"""
