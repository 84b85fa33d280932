"""Source validation jobs: constraint checks, typed ingest with quarantine, CSV seed ingest,
defaults, and cascading deletes and key changes over the latest source state."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.operators import integrity
from spokehouse.schemas import (EXTRACT_TABLES, FOREIGN_KEYS, MAX_WIDTHS, REQUIRED_COLUMNS,
                                SOURCE_KEYS, SOURCE_SCHEMAS)
from spokehouse.session import new_run_folder
from spokehouse.sources.tables import REPORT_END, Source, extract_on, latest_versions

SOURCE_TABLES = list(SOURCE_SCHEMAS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def number_ranges(feed: DataFrame, types: T.StructType) -> DataFrame:
    """Check the numbers of a text feed against their types before they are cast.

    Rows that fit are written with their declared types, the others with one row per misfit, its column, value
    and problem. Returns one row per column of ``types``: values_checked (not NULL), too_small and too_large.
    """
    folder = new_run_folder(feed.sparkSession, "number-ranges")
    checked = feed.withColumn("_misfits", integrity.misfits(types))
    checked.where(F.size("_misfits") == 0).select(*[
        F.col(c).cast(types[c].dataType) if c in types.names else F.col(c) for c in feed.columns]).write.parquet(f"{folder}/valid")
    checked.select("*", F.explode("_misfits").alias("_misfit")).select(*feed.columns, "_misfit.*").write.parquet(
        f"{folder}/quarantine")
    problems = feed.select(F.explode(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.col(f.name).alias("value"),
        integrity.number_problem(F.col(f.name), f.dataType).alias("problem")) for f in types.fields])).alias("n")).select("n.*")
    names = feed.sparkSession.createDataFrame([(name,) for name in types.names], "column_name string")
    counts = problems.groupBy("column_name").agg(
        F.count("value").alias("values_checked"), *[F.count(F.when(F.col("problem") == p, 1)).alias(p)
                                                    for p in ("too_small", "too_large")])
    return names.join(counts, "column_name", "left").na.fill(0)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of primary and unique keys held by more than one row, per table."""
    src = Source(spark, source_dir)
    frames = []
    for table, key_sets in SOURCE_KEYS.items():
        for keys in key_sets:
            dup = integrity.duplicate_keys(src(table), list(keys))
            frames.append(dup.select(F.lit(table).alias("table_name"),
                                     F.lit(",".join(keys)).alias("key_columns"),
                                     integrity.key_text(list(keys)).alias("key_value"),
                                     "row_count"))
    return _union(frames)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """References that match no parent row; the manager reference within one extract."""
    src = Source(spark, source_dir)
    frames = []
    for child, fk, parent, pk, _ in FOREIGN_KEYS:
        same = ["extracted_on"] if child == parent == "staffs" else None
        bad = integrity.orphans(src(child), src(parent), fk, pk, same)
        frames.append(bad.groupBy(F.col(fk).alias("value")).agg(
            F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"{child}.{fk}").alias("child"), F.lit(f"{parent}.{pk}").alias("parent"),
            "value", "row_count"))
    return _union(frames)


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in required columns and overlong strings, per table and column."""
    src = Source(spark, source_dir)
    frames = []
    for table in SOURCE_TABLES:
        required = list(REQUIRED_COLUMNS.get(table, ()))
        widths = MAX_WIDTHS.get(table, {})
        if not required and not widths:
            continue
        v = integrity.column_violations(src(table), required, widths)
        frames.append(v.select(F.lit(table).alias("table_name"), "column_name", "rule",
                               "violations"))
    return _union(frames)


def source_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Validate every source table against the source constraints and write valid rows as
    typed tables and quarantined rows with their reasons; counts per table.

    Each table is written once, partitioned into ``valid=true`` and ``valid=false``; the
    tables are written concurrently.
    """
    src = Source(spark, source_dir)
    folder = target or new_run_folder(spark, "source-ingest")

    def ingest(table: str) -> str:
        reasons = integrity.violation_reasons(list(REQUIRED_COLUMNS.get(table, ())),
                                              MAX_WIDTHS.get(table, {}))
        rows = src(table).withColumn("reasons", reasons).withColumn(
            "valid", F.size("reasons") == 0)
        path = f"{folder}/{table}"
        rows.write.mode("errorifexists").partitionBy("valid").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=8) as pool:
        paths = dict(zip(SOURCE_TABLES, pool.map(ingest, SOURCE_TABLES)))
    frames = []
    for table, path in paths.items():
        schema = T.StructType(SOURCE_SCHEMAS[table].fields + [
            T.StructField("reasons", T.ArrayType(T.StringType())),
            T.StructField("valid", T.BooleanType())])
        written = spark.read.schema(schema).parquet(path)
        frames.append(written.agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col("valid"), 1)).alias("rows_valid"),
            F.count(F.when(~F.col("valid"), 1)).alias("rows_quarantined")))
    return _union(frames)


def _csv_field(c: str, dtype: T.DataType) -> Column:
    """One CSV field: empty for NULL, quoted with doubled quotes only when it holds a comma,
    a line break or a leading quote."""
    if isinstance(dtype, T.TimestampNTZType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = F.col(c).cast("string")
    needs_quotes = (text.contains(",") | text.contains("\n") | text.contains("\r")
                    | text.startswith('"'))
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def write_seed_csv(df: DataFrame, schema: T.StructType, path: str) -> None:
    """Write ``df`` as a headerless CSV file set, columns in schema order."""
    line = F.concat_ws(",", *[_csv_field(f.name, f.dataType) for f in schema.fields])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_seed_csv(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Read headerless CSV by position with declared types; malformed lines are kept aside
    in ``_corrupt_record`` instead of failing the read."""
    full = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(full).option("header", "false").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("multiLine", "true").option("quote", '"').option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "true").csv(path))


def _blank_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def matched_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """For each distinct row, ``n``: how many of its copies in ``a`` have one in ``b``, NULL equal to NULL.

    Both tables are counted in one grouping, so that each row is shuffled once.
    """
    both = a.withColumn("_a", F.lit(1)).unionByName(b.withColumn("_a", F.lit(0)))
    return both.groupBy(*a.columns).agg(F.least(F.sum("_a"), F.sum(1 - F.col("_a"))).alias("n")).select("n")


def csv_seed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round trip of every source table through headerless seed CSV files: rows read back,
    rows equal to a source row (one to one), and malformed lines."""
    src = Source(spark, source_dir)
    folder = new_run_folder(spark, "csv-seed")

    def round_trip(table: str) -> str:
        schema = SOURCE_SCHEMAS[table]
        write_seed_csv(src(table), schema, f"{folder}/csv/{table}")
        parsed = read_seed_csv(spark, schema, f"{folder}/csv/{table}")
        parsed.write.mode("errorifexists").parquet(f"{folder}/typed/{table}")
        return table

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(round_trip, SOURCE_TABLES))
    frames = []
    for table in SOURCE_TABLES:
        schema = SOURCE_SCHEMAS[table]
        typed = spark.read.parquet(f"{folder}/typed/{table}")
        good = typed.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
        equal = matched_rows(_blank_as_null(good), _blank_as_null(src(table))).select(
            F.lit(0).alias("r"), F.lit(0).alias("j"), F.col("n").alias("e"))
        counts = typed.select(F.lit(1).alias("r"),
                              F.col("_corrupt_record").isNotNull().cast("int").alias("j"),
                              F.lit(0).alias("e"))
        frames.append(counts.unionByName(equal).agg(
            F.lit(table).alias("table_name"), F.sum("r").cast("long").alias("rows_read"),
            F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("rows_equal"),
            F.sum("j").cast("long").alias("rows_rejected")))
    return _union(frames)


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines conformed to declared types: without a discount column every line takes
    the default 0; with it, an explicit NULL stays NULL."""
    items = Source(spark, source_dir)("order_items")
    schema = T.StructType([f for f in SOURCE_SCHEMAS["order_items"].fields
                           if f.name != "recorded_at"])
    defaults = {"discount": 0}
    omitted = integrity.conform(items.drop("discount"), schema, defaults)
    given = integrity.conform(items, schema, defaults)
    return (omitted.withColumn("variant", F.lit("omitted"))
            .unionByName(given.withColumn("variant", F.lit("given")))
            .select("variant", *schema.fieldNames()))


# --------------------------------------------------------------------------- cascades

CASCADE_TABLES = ["brands", "categories", "products", "stores", "staffs", "customers",
                  "gift_card_usages", "customer_services", "store_orders", "order_items",
                  "stocks"]
CASCADE_KEYS = {"brands": ["brand_id"], "categories": ["category_id"],
                "products": ["product_id"], "stores": ["store_id"], "staffs": ["staff_id"],
                "customers": ["customer_id"], "store_orders": ["order_id"],
                "gift_card_usages": ["id"],
                "customer_services": [f.name for f in SOURCE_SCHEMAS["customer_services"].fields],
                "order_items": [f.name for f in SOURCE_SCHEMAS["order_items"].fields],
                "stocks": ["store_id", "product_id"]}


def current_source_state(src: Source) -> dict[str, DataFrame]:
    """Latest extracts (without the date), distinct event rows, latest order versions."""
    state = {}
    for name in CASCADE_TABLES:
        frame = src(name)
        if name in EXTRACT_TABLES:
            frame = extract_on(frame, REPORT_END)
        elif name == "store_orders":
            frame = latest_versions(frame)
        else:
            frame = frame.dropDuplicates()
        state[name] = frame
    return state


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two delete requests on the current source state: brand 11, and the customer with the
    most gift card uses. Rows removed per table, or a rejection."""
    src = Source(spark, source_dir)
    state = current_source_state(src)
    edges = [e for e in FOREIGN_KEYS if e[0] in state and e[2] in state]
    top_user = (state["gift_card_usages"].where(F.col("customer").isNotNull())
                .groupBy("customer").count()
                .orderBy(F.col("count").desc(), F.col("customer").asc()).limit(1)
                .select(F.col("customer").alias("customer_id")))
    requests = [(1, "brands", spark.createDataFrame([(11,)], "brand_id long")),
                (2, "customers", top_user)]
    frames = []
    for number, table, doomed in requests:
        removed, blocking = integrity.cascade_delete(state, CASCADE_KEYS, edges, table, doomed)
        rejected = blocking.limit(1).count() > 0
        for name in CASCADE_TABLES:
            n = F.lit(0).cast("long") if rejected else F.count(F.lit(1))
            frames.append(removed[name].agg(F.lit(number).alias("request"),
                                            F.lit(name).alias("table_name"),
                                            n.alias("rows_removed"),
                                            F.lit(rejected).alias("rejected")))
    return _union(frames)


def cascade_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move every product id of brand 11 to id + 1000000 in products, order lines and stock."""
    src = Source(spark, source_dir)
    tables = {n: src(n) for n in ("products", "order_items", "stocks")}
    mapping = (tables["products"].where(F.col("brand_id") == 11).select("product_id").distinct()
               .select(F.col("product_id").alias("old"),
                       (F.col("product_id") + 1000000).alias("new")))
    edges = [e for e in FOREIGN_KEYS if e[0] in tables and e[2] in tables]
    updated = integrity.cascade_rekey(tables, edges, "products", "product_id",
                                      mapping, mark="_rekeyed")
    frames = []
    for name in ("products", "order_items", "stocks"):
        after = updated[name]
        frames.append(after.agg(F.lit(name).alias("table_name"),
                                F.count(F.when(F.col("_rekeyed"), 1)).alias("rows_changed"),
                                F.count(F.lit(1)).alias("rows_total")))
    return _union(frames)


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
    f"concat_ws('|', {', '.join(f'coalesce(CAST({k} AS VARCHAR), {chr(39)}{chr(39)})' for k in keys)})"
    f" AS key_value, count(*) AS row_count FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for table, key_sets in SOURCE_KEYS.items() for keys in key_sets)

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{fk}' AS child, '{p}.{pk}' AS parent, c.{fk} AS value, count(*) AS row_count "
    f"FROM {c} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} q WHERE q.{pk} = c.{fk}"
    + (" AND q.extracted_on = c.extracted_on" if c == p == "staffs" else "") + f") GROUP BY c.{fk}"
    for c, fk, p, pk, _ in FOREIGN_KEYS)
