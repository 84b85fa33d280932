"""The retail warehouse: staging, dimensions and facts, loaded once per load date.

``RetailWarehouse.refresh(L)`` runs the whole load for end date (and as-of date) ``L``:
staging, then the dimensions, then the facts. Each loader writes its output, then commits
it together with its audit "finished" row (see ``sources.store``). A load that stopped
midway is resumed by rerunning the same load date: loaders that finished in the stopped run
are kept, the others run again, and appends keyed by the run replace their earlier attempt.

Behaviours of the original loader that look like defects are corrected by default;
``LoadOptions`` switches each one back (the "legacy" forms) for comparison.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.functions import money
from spokehouse.operators import facts, scd
from spokehouse.operators.staging import in_window
from spokehouse.schemas import (EVENT_DATE_COLUMN, EXTRACT_TABLES, FOLDED_SCHEMAS, OPTIONAL_SCHEMAS,
                                SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS, WHOLE_TABLES)
from spokehouse.sources.store import FINISHED, LOG_TABLE, STARTED, Run, TableStore
from spokehouse.sources.tables import MIN_DATE, Source, as_date, extract_at, latest_versions, \
    recorded_before

STAGING = "staging"
DIMENSIONS = ["dim_customer", "dim_product", "dim_staff", "dim_store", "dim_gift"]
FACTS = ["fact_order_transactional", "fact_service_transactional",
         "fact_customer_gift_card_factless", "fact_product_daily",
         "fact_staff_sale_accumulative"]
LOADERS = [STAGING] + DIMENSIONS + ["dim_service_type"] + FACTS
# Loaders of one phase do not read each other's output; a phase runs after the one before.
PHASES = [{STAGING}, set(DIMENSIONS) | {"dim_service_type"}, set(FACTS)]
WAREHOUSE_TABLES = DIMENSIONS + FACTS
# Facts that copy the rows of one staged event table.
EVENT_FACTS = {"fact_service_transactional": "customer_services",
               "fact_customer_gift_card_factless": "gift_card_usages"}

# What each loader reads from staging.
LOADER_INPUTS = {
    "dim_customer": {"customers"},
    "dim_product": {"products", "brands", "categories"},
    "dim_staff": {"staffs"},
    "dim_store": {"stores"},
    "dim_gift": {"gift_cards"},
    "dim_service_type": {"customer_service_type"},
    "fact_order_transactional": {"store_orders", "order_items", "products", "brands",
                                 "categories"},
    "fact_service_transactional": {"customer_services"},
    "fact_customer_gift_card_factless": {"gift_card_usages"},
    "fact_product_daily": {"store_orders", "order_items", "stocks", "products", "brands",
                           "categories"},
    "fact_staff_sale_accumulative": {"store_orders", "order_items"},
}
LOADER_NEEDS = {"fact_order_transactional": {"dim_product"},
                "fact_product_daily": {"dim_product"}}

STAGED_SOURCES = list(EXTRACT_TABLES) + list(WHOLE_TABLES) + list(EVENT_DATE_COLUMN) + [
    "order_items"]


def staged_name(source: str) -> str:
    return f"staging_{source}"


def _staging_schemas() -> dict[str, T.StructType]:
    out = {}
    for name, schema in {**SOURCE_SCHEMAS, **OPTIONAL_SCHEMAS}.items():
        fields = [f for f in schema.fields if f.name != "extracted_on"]
        if name in EVENT_DATE_COLUMN or name == "order_items":
            fields.append(T.StructField("loaded_on", T.DateType()))
        out[staged_name(name)] = T.StructType(fields)
    return out


SCHEMAS = {**_staging_schemas(), **WAREHOUSE_SCHEMAS}
PARTITIONS = {staged_name("store_orders"): ("order_month",),
              "fact_order_transactional": ("ordered_month",),
              "fact_product_daily": ("month",)}

# Dates that decide where the next load window of a table begins.
WINDOW_DATES = {**{staged_name(name): column for name, column in EVENT_DATE_COLUMN.items()},
                "fact_order_transactional": "ordered_date", "fact_service_transactional": "date",
                "fact_customer_gift_card_factless": "date", "fact_product_daily": "until"}

CUSTOMER_CONTACT = ["phone", "email", "street", "city", "state", "zip_code"]


@dataclass
class LoadOptions:
    """Switches for the original loader's behaviours; the defaults are the corrected ones."""

    min_date: dt.date = MIN_DATE
    # The card-use fact binds columns by position: card as customer, customer as card.
    legacy_gift_binding: bool = False
    # The staff rate divides a weighted mean again by the number of partials.
    legacy_staff_rate: bool = False
    # The order fact is loaded up to this fixed date instead of each load's end date.
    order_fact_cutoff: dt.date | None = None
    # A product deleted at the source and back later gets a new current version.
    reopen_returning_products: bool = True
    # A staff member missing from the source counts as a phone change to NULL.
    absent_staff_phone_null: bool = False
    # Loaders to run (default all) and source tables to stage (default what they need).
    loaders: list[str] | None = None
    staged_sources: list[str] | None = None
    # Whether the whole load, its reset and its restart include the service-type dimension.
    service_types: bool = False
    # Clock for audit rows; a test can pass a fixed one.
    clock: object = field(default=dt.datetime.now)


class StopLoad(RuntimeError):
    """Raised by a test hook to stop a load after a write."""


class RetailWarehouse:
    """Staging area and warehouse of the retail model under one folder."""

    def __init__(self, spark: SparkSession, root: str, source: Source,
                 options: LoadOptions | None = None):
        self.spark = spark
        self.source = source
        self.options = options or LoadOptions()
        self.store = TableStore(spark, root, {**SCHEMAS, **FOLDED_SCHEMAS}, PARTITIONS, WINDOW_DATES,
                                {"fact_product_daily": lambda months: facts.unfold_days(months, no_sales())})
        self.stop_after: str | None = None  # test hook: stop after this loader's write

    # ------------------------------------------------------------------ selection
    def loaders(self) -> list[str]:
        wanted = self.options.loaders
        if wanted is None:
            chosen = [x for x in LOADERS if x != "dim_service_type" or self.options.service_types]
        else:
            chosen = set(wanted)
            for name in list(chosen):
                chosen |= LOADER_NEEDS.get(name, set())
            chosen.add(STAGING)
            chosen = [x for x in LOADERS if x in chosen]
        return chosen

    def staged_sources(self) -> list[str]:
        if self.options.staged_sources is not None:
            return list(self.options.staged_sources)
        if self.options.loaders is None:
            return STAGED_SOURCES + (list(OPTIONAL_SCHEMAS) if self.options.service_types else [])
        needed: set[str] = set()
        for name in self.loaders():
            needed |= LOADER_INPUTS.get(name, set())
        if "order_items" in needed:
            needed.add("store_orders")
        return [s for s in [*STAGED_SOURCES, *OPTIONAL_SCHEMAS] if s in needed]

    # ------------------------------------------------------------------ reading
    def table(self, name: str) -> DataFrame:
        """A warehouse or staging table (``staging_<source>``) as committed."""
        frame = self.store.unfolded(name, self.store.read(name))
        return frame.select(*SCHEMAS[name].fieldNames())

    def logs(self) -> DataFrame:
        return self.store.logs()

    def window_start(self, table: str) -> dt.date:
        """The day after the table's largest date, or the floor date if it is empty."""
        last = self.store.last_date(table)
        return last + dt.timedelta(days=1) if last else self.options.min_date

    # ------------------------------------------------------------------ whole load
    def refresh(self, load_date: dt.date | str) -> dict[str, str]:
        """Run the load for ``load_date``; returns what happened to each loader."""
        with self.store.load():
            return self._refresh(as_date(load_date))

    def _refresh(self, load_date: dt.date) -> dict[str, str]:
        report: dict[str, str] = {}
        last = self.store.last_run()
        if last is not None and not last.finished and last.load_date != load_date:
            report.update({f"{k}@{last.load_date}": v for k, v in self._run(last, []).items()})
        if last is not None and not last.finished and last.load_date == load_date:
            run, opening = last, []
        else:
            run, opening = self.store.begin_run(load_date)
        report.update(self._run(run, opening))
        return report

    def _run(self, run: Run, opening: list[dict]) -> dict[str, str]:
        """Run the loaders of ``run`` not finished yet, phase by phase.

        Within a phase (staging; dimensions; facts) the loaders are independent and run
        concurrently. A phase's start rows are committed before its work, together with the
        previous phase's outputs and finish rows, so every commit is one journal write.
        """
        report = {}
        for name in self.loaders():
            if name in run.done:
                report[name] = "already loaded"
        resumed = bool(run.done) or not opening
        pending = list(opening)
        for phase in PHASES:
            todo = [x for x in self.loaders() if x in phase and x not in run.done]
            if not todo:
                continue
            pending += [self.store.log_entry(run, n, STARTED, self._stamp(n, run)) for n in todo]
            self.store.commit(pending)

            def load(name: str) -> list[dict]:
                entries = getattr(self, f"_load_{name}")(run)
                return entries + [self.store.log_entry(run, name, FINISHED,
                                                       self._stamp(name, run))]

            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                results = list(pool.map(load, todo))
            if self.stop_after in todo:
                raise StopLoad(self.stop_after)
            pending = [e for r in results for e in r]
            for name in todo:
                report[name] = "resumed" if resumed else "loaded"
        pending.append({"kind": "run_end", "run": run.run, "load_date": run.load_date})
        self.store.commit(pending)
        return report

    def _stamp(self, name: str, run: Run) -> dt.datetime:
        if name == "fact_staff_sale_accumulative":
            return dt.datetime.combine(run.load_date, dt.time())
        return self.options.clock()

    def reset(self) -> None:
        """Empty every dimension, fact and the log; staging is kept."""
        names = WAREHOUSE_TABLES + (["dim_service_type"] if "dim_service_type" in self.loaders() else [])
        entries = self.store.reset_entries(names + [LOG_TABLE])
        last = self.store.last_run()
        if last is not None and not last.finished:
            entries.append({"kind": "run_end", "run": last.run, "load_date": last.load_date})
        self.store.commit(entries)

    # ------------------------------------------------------------------ staging
    def _load_staging(self, run: Run) -> list[dict]:
        """Full refresh of extracts and lookups; incremental event tables; order lines of
        the orders staged in this run. Everything is committed together."""
        L = run.load_date
        wanted = self.staged_sources()
        extracts = {*EXTRACT_TABLES, *OPTIONAL_SCHEMAS}
        full = [s for s in wanted if s in extracts or s in WHOLE_TABLES]
        events = [s for s in wanted if s in EVENT_DATE_COLUMN]

        def refresh_one(name: str) -> list[dict]:
            frame = self.source(name)
            if name in extracts:
                frame = extract_at(frame, L)
            return self.store.write_generation(staged_name(name), frame, run)

        def stage_events(name: str) -> list[dict]:
            entries = self.store.write_batch(staged_name(name), self.new_event_rows(name, L), run)
            return entries + (stage_lines(entries) if name == "store_orders" and "order_items" in wanted else [])

        def stage_lines(staged: list[dict]) -> list[dict]:
            new_orders = self.store.read_batch(staged_name("store_orders"), run, staged)
            items = self.source("order_items")
            lines = (items.where(recorded_before(items, L))
                     .join(new_orders.select("order_id"), "order_id", "left_semi")
                     .dropDuplicates().withColumn("loaded_on", F.lit(L)))
            return self.store.write_batch(staged_name("order_items"), lines, run)

        # Orders and their lines take longest, so events start first and extracts run beside them.
        with ThreadPoolExecutor(max_workers=8) as pool:
            started = [pool.map(stage_events, events), pool.map(refresh_one, full)]
            return [entry for results in started for entries in results for entry in entries]

    def new_event_rows(self, name: str, load_date: dt.date) -> DataFrame:
        """Rows of event table ``name`` to stage at ``load_date``.

        The source as seen at the load (rows recorded before it; for orders, each order's
        latest version), restricted to ``[next start, load_date)`` where the next start
        follows the largest date already staged.
        """
        date_col = EVENT_DATE_COLUMN[name]
        start = self.window_start(staged_name(name))
        raw = self.source(name)
        seen = raw.where(recorded_before(raw, load_date))
        if name == "store_orders":
            # Only orders with a version in the window can have their latest one there.
            wanted = seen.where(in_window(date_col, start, load_date)).select("order_id").distinct()
            seen = latest_versions(seen.join(wanted, "order_id", "left_semi"))
        else:
            seen = self.without_erased(name, seen.dropDuplicates(), load_date)
        rows = seen.where(in_window(date_col, start, load_date))
        rows = rows.withColumn("loaded_on", F.lit(load_date))
        if name == "store_orders":
            rows = rows.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
        return rows

    def without_erased(self, source: str, rows: DataFrame, load_date: dt.date) -> DataFrame:
        """Service visits without the descriptions of erased customers, unless they have come back."""
        if source != "customer_services" or not self.store.generation("erased_customers"):
            return rows
        customers = extract_at(self.source("customers"), load_date)
        erased = self.table("erased_customers").join(customers, "customer_id", "left_anti").select(
            F.col("customer_id").alias("_erased"))
        marked = rows.join(erased, rows["customer_id"] == F.col("_erased"), "left")
        return marked.withColumn("description", F.when(F.col("_erased").isNull(), F.col("description"))).drop("_erased")

    # ------------------------------------------------------------------ dimensions
    def _staged(self, source: str) -> DataFrame:
        return self.table(staged_name(source))

    def _load_dim_customer(self, run: Run) -> list[dict]:
        dim = self.table("dim_customer")
        src = self._staged("customers").select(*dim.columns)
        # The row of an erased customer holds only the id; one who comes back is filled anew.
        erased = dim.where(F.coalesce(*dim.columns[1:]).isNull()).join(src, "customer_id", "left_semi")
        dim = dim.join(erased, "customer_id", "left_anti")
        merged = scd.scd1(dim, src, "customer_id", CUSTOMER_CONTACT)
        return self.store.write_generation("dim_customer", merged, run)

    def _load_dim_store(self, run: Run) -> list[dict]:
        dim = self.table("dim_store")
        src = self._staged("stores").select(*dim.columns)
        merged = scd.scd1(dim, src, "store_id", CUSTOMER_CONTACT)
        return self.store.write_generation("dim_store", merged, run)

    def _load_dim_gift(self, run: Run) -> list[dict]:
        dim = self.table("dim_gift")
        src = self._staged("gift_cards").select(*dim.columns)
        return self.store.write_generation("dim_gift", scd.scd0(dim, src, "id"), run)

    def _load_dim_service_type(self, run: Run) -> list[dict]:
        dim = self.table("dim_service_type")
        src = self._staged("customer_service_type").select(*dim.columns)
        merged = scd.scd1(dim, src, "id", ["description"])
        return self.store.write_generation("dim_service_type", merged, run)

    def _load_dim_staff(self, run: Run) -> list[dict]:
        dim = self.table("dim_staff")
        staff = with_manager_names(self._staged("staffs"))
        src = staff.select("staff_id", "first_name", "last_name", "email", "active", "store_id",
                           "manager_id", "manager_first_name", "manager_last_name",
                           F.lit(None).cast("string").alias("original_phone"),
                           F.lit(None).cast("date").alias("effective_date"),
                           F.col("phone").alias("current_phone"))
        merged = scd.scd3(dim, src, "staff_id", "current_phone", "original_phone",
                          "current_phone", "effective_date", run.load_date,
                          absent_means_null=self.options.absent_staff_phone_null)
        return self.store.write_generation("dim_staff", merged, run)

    def _load_dim_product(self, run: Run) -> list[dict]:
        dim = self.table("dim_product")
        src = denormalize_products(self._staged("products"), self._staged("brands"),
                                   self._staged("categories"))
        merged = scd.scd2(dim, src, "product_id", ["list_price"], "product_code",
                          run.load_date, source_key="product_src_id",
                          reopen_returning=self.options.reopen_returning_products)
        return self.store.write_generation("dim_product", merged, run)

    # ------------------------------------------------------------------ facts
    def _staged_orders_between(self, start: dt.date, end: dt.date) -> DataFrame:
        orders = self.store.read(staged_name("store_orders"))
        months = F.col("order_month") >= F.lit(start.strftime("%Y-%m"))
        return orders.where(months & in_window("order_date", start, end))

    def _lines_between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Staged lines that hold those of the orders staged between two dates, from the batches that these
        orders can be in. Once orders were corrected, their lines can be in any batch."""
        orders, items = staged_name("store_orders"), self.store.read(staged_name("order_items"))
        if not self.store.tables[orders].months:
            batches = self.store.batches_since(orders, start) if start < end else []
            items = items.where(F.col("batch").isin(batches))
        return items.select("order_id", "item_id", "product_id", "quantity", "list_price",
                            "discount")

    def _load_fact_order_transactional(self, run: Run) -> list[dict]:
        start = self.window_start("fact_order_transactional")
        end = self.options.order_fact_cutoff or run.load_date
        orders = self._staged_orders_between(start, end)
        lines = self._lines_between(start, end)
        rows = facts.order_lines_fact(orders.drop("loaded_on", "recorded_at"), lines)
        dim = self.table("dim_product").where("current_flag")
        rows = facts.lookup_current_key(rows, dim, "product_id", "product_src_id", "product_code")
        return self.store.write_batch("fact_order_transactional", order_fact_columns(rows), run)

    def event_columns(self, table: str) -> dict[str, str]:
        """Which column of the staged events becomes which column of their fact."""
        if table == "fact_service_transactional":
            return {"customer_id": "customer_id", "date": "date", "type": "service_type", "cost": "service_cost"}
        if self.options.legacy_gift_binding:
            return {"card": "customer_id", "customer": "gift_id", "date": "date"}
        return {"customer": "customer_id", "card": "gift_id", "date": "date"}

    def _event_fact(self, run: Run, table: str) -> list[dict]:
        start = self.window_start(table)
        staged = self.store.read(staged_name(EVENT_FACTS[table])).where(
            in_window("date", start, run.load_date))
        return self.store.write_batch(table, facts.event_fact(staged, self.event_columns(table)), run)

    def _load_fact_service_transactional(self, run: Run) -> list[dict]:
        return self._event_fact(run, "fact_service_transactional")

    def _load_fact_customer_gift_card_factless(self, run: Run) -> list[dict]:
        return self._event_fact(run, "fact_customer_gift_card_factless")

    def _load_fact_product_daily(self, run: Run) -> list[dict]:
        start = self.window_start("fact_product_daily")
        end = run.load_date
        current = self.table("dim_product").where("current_flag").select(
            F.col("product_src_id").alias("product_id"), "product_code")
        stocks = self._staged("stocks").join(current, "product_id", "left").select(
            "store_id", "product_code", F.col("quantity").alias("stock_quantity"))
        orders = self._staged_orders_between(start, end)
        items = self._lines_between(start, end)
        sold = (orders.select("order_id", "store_id", F.col("order_date").alias("date"))
                .join(items.select("order_id", "product_id", "quantity", "list_price",
                                   "discount"), "order_id")
                .join(current, "product_id").withColumn("_net", money.net()))
        measures = {"sale_count": F.sum("quantity").cast("long"),
                    "sale_income": money.round_cents(F.sum("_net"))}
        snap = facts.periodic_snapshot(stocks, sold, ["store_id", "product_code"], start, end,
                                       measures, no_sales(), month_col="month", folded=True)
        return self.store.write_batch("fact_product_daily", snap, run)

    def _load_fact_staff_sale_accumulative(self, run: Run) -> list[dict]:
        start = self.previous_end("fact_staff_sale_accumulative") or self.options.min_date
        orders = self._staged_orders_between(start, run.load_date)
        partials = facts.staff_daily_partials(
            orders.select("order_id", "staff_id", "order_date"), self._lines_between(start, run.load_date))
        prior = self.table("fact_staff_sale_accumulative")
        merged = facts.accumulate_staff(prior, partials, self.options.legacy_staff_rate)
        return self.store.write_generation("fact_staff_sale_accumulative", merged, run)

    def previous_end(self, loader: str) -> dt.date | None:
        """End date of the loader's last finished load, from the audit log."""
        logs = self.store.logs().where((F.col("table_name") == loader)
                                       & (F.col("status") == FINISHED))
        value = logs.agg(F.max("date")).first()[0]
        return value.date() if value is not None else None


def no_sales() -> dict[str, Column]:
    """What the daily snapshot says of a day without sales."""
    return {"sale_count": F.lit(0).cast("long"), "sale_income": F.lit(0).cast(money.CENTS)}


def order_fact_columns(rows: DataFrame) -> DataFrame:
    """The columns of the order fact, from order lines with amounts and product codes."""
    return rows.select(
        "store_id", "staff_id", "customer_id", "product_code",
        F.col("order_date").alias("ordered_date"), "required_date",
        F.col("quantity").alias("product_count"), "item_income_without_discount",
        F.col("discount").alias("discount_rate"), "discount_amount", "sale_income_with_discount",
        "order_id", "product_id", F.date_format("order_date", "yyyy-MM").alias("ordered_month"))


def with_manager_names(staff: DataFrame) -> DataFrame:
    """Add the direct manager's first and last name from the same staff rows (NULL for the
    head of the chain and for a manager id that matches nobody)."""
    managers = staff.select(F.col("staff_id").alias("_mid"),
                            F.col("first_name").alias("manager_first_name"),
                            F.col("last_name").alias("manager_last_name")).dropDuplicates(["_mid"])
    joined = staff.join(managers, staff["manager_id"] == managers["_mid"], "left")
    return joined.drop("_mid")


def denormalize_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with brand and category names; a product matching no brand or no category
    is dropped. The lookups are small and broadcast after a size check."""
    return (products.join(brands, "brand_id")
            .join(categories, "category_id")
            .select("product_id", "product_name", "brand_id", "brand_name", "category_id",
                    "category_name", "model_year", "list_price"))
