"""Integrity checks that return offending rows instead of rejecting statements, and the
cascading delete and key change along foreign keys."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.session import new_run_folder


def key_text(columns: list[str]) -> Column:
    """Key values joined by '|': integers in decimal, dates as yyyy-MM-dd, NULL as ''."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; NULLs compare equal, repeats count."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col("row_count") > 1)


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str,
            same: list[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent ``pk`` (optionally also matching
    the ``same`` columns, e.g. the same extract)."""
    same = same or []
    keys = parent.select(F.col(pk).alias(fk), *same).distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, [fk, *same], "left_anti")


def column_violations(df: DataFrame, required: list[str], widths: dict[str, int]) -> DataFrame:
    """(column_name, rule, violations) for NULLs in required columns and strings longer than
    their width in characters; one scan, only rules with at least one violation."""
    aggs, labels = [], []
    for c in required:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)))
        labels.append((c, "null"))
    for c, w in widths.items():
        aggs.append(F.count(F.when(F.length(c) > w, 1)))
        labels.append((c, "length"))
    if not aggs:
        return df.sparkSession.createDataFrame([], "column_name string, rule string, violations long")
    counts = df.agg(*[a.alias(f"_v{i}") for i, a in enumerate(aggs)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                              F.col(f"_v{i}").cast("long").alias("violations"))
                     for i, (c, r) in enumerate(labels)])
    return counts.select(F.inline(rows)).where(F.col("violations") > 0)


def violation_reasons(required: list[str], widths: dict[str, int]) -> Column:
    """Array of reasons ('null:<col>', 'length:<col>') a row breaks the constraints."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in required]
    checks += [F.when(F.length(c) > w, F.lit(f"length:{c}")) for c, w in widths.items()]
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def number_bounds(dtype: T.DataType) -> tuple[int | Decimal, int | Decimal]:
    """The smallest and the largest number of a whole-number or decimal type."""
    if isinstance(dtype, T.DecimalType):
        high = Decimal(10 ** dtype.precision - 1).scaleb(-dtype.scale)
        return -high, high
    bits = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}[dtype.simpleString()]
    return -(1 << bits - 1), (1 << bits - 1) - 1


def number_problem(text: Column, dtype: T.DataType) -> Column:
    """Why a number written as text does not fit its type: 'too_small', 'too_large' or 'not_a_number';
    NULL if it fits or is NULL. The bounds themselves fit."""
    low, high = (F.lit(str(bound)).cast("decimal(38,10)") for bound in number_bounds(dtype))
    exact, rough = text.try_cast("decimal(38,10)"), text.try_cast("double")  # rough: more than 28 whole digits
    return (F.when(text.isNull(), None).when(rough.isNull() | F.isnan(rough), "not_a_number")
            .when(F.coalesce(exact < low, rough < 0), "too_small")
            .when(F.coalesce(exact > high, rough > 0), "too_large"))


def misfits(types: T.StructType) -> Column:
    """The numbers of a text row that don't fit their types, as an array of (column_name, value, problem)."""
    found = [F.when(number_problem(F.col(f.name), f.dataType).isNotNull(), F.struct(
        F.lit(f.name).alias("column_name"), F.col(f.name).alias("value"),
        number_problem(F.col(f.name), f.dataType).alias("problem"))) for f in types.fields]
    return F.filter(F.array(*found), lambda m: m.isNotNull())


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object]) -> DataFrame:
    """Cast to the declared types; a column the input omits takes its default. An explicit
    NULL in a present column stays NULL."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(cols)


def cascade_delete(tables: dict[str, DataFrame], keys: dict[str, list[str]],
                   edges: list[tuple[str, str, str, str, bool]], table: str,
                   doomed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rows removed by deleting ``doomed`` (key rows of ``table``) with its descendants.

    Removal follows the cascading edges (child, fk, parent, pk, True). Each turn looks only at rows that
    the turn before removed for the first time, so it ends when keys form a loop, too. Returns the removed
    rows per table and the surviving rows that still refer to a removed row along a non-cascading
    edge; any such row rejects the delete.
    """
    spark = doomed.sparkSession
    folder = new_run_folder(spark, "cascade")
    turn, first = 0, tables[table].join(doomed, keys[table], "left_semi").dropDuplicates()
    removed, frontier = {}, {table: first}
    while frontier:
        fresh = {}
        for name, rows in frontier.items():
            new = rows.dropDuplicates() if name not in removed else rows.dropDuplicates().subtract(removed[name])
            new.write.parquet(f"{folder}/{turn}/{name}")
            new = spark.read.parquet(f"{folder}/{turn}/{name}")
            if not new.isEmpty():
                fresh[name] = new
                removed[name] = new if name not in removed else removed[name].unionByName(new)
        frontier, turn = {}, turn + 1
        for child, fk, parent, pk, cascade in edges:
            if cascade and parent in fresh:
                hit = tables[child].join(fresh[parent].select(F.col(pk).alias(fk)).distinct(), fk, "left_semi").select(
                    tables[child].columns)
                frontier[child] = hit if child not in frontier else frontier[child].unionByName(hit)
    removed = {name: removed.get(name, rows.limit(0)) for name, rows in tables.items()}
    blockers = []
    for child, fk, parent, pk, cascade in edges:
        if cascade:
            continue
        gone_rows = removed[child].select(*[F.col(k).alias(f"_g_{k}") for k in keys[child]])
        same_row = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_g_{k}"))
                                               for k in keys[child]])
        survivors = tables[child].join(gone_rows, same_row, "left_anti")
        gone = removed[parent].select(F.col(pk).alias(fk)).distinct()
        blockers.append(survivors.join(gone, fk, "left_semi")
                        .select(F.lit(f"{child}.{fk}").alias("reference"), F.col(fk).alias("value")))
    blocking = reduce(lambda a, b: a.unionByName(b), blockers)
    return removed, blocking


def cascade_rekey(tables: dict[str, DataFrame], edges: list[tuple[str, str, str, str, bool]],
                  table: str, column: str, mapping: DataFrame,
                  mark: str | None = None) -> dict[str, DataFrame]:
    """Apply an old-to-new key mapping (columns ``old``, ``new``) to ``table.column`` and to
    every column referring to it along cascading edges. Row counts never change. With
    ``mark``, a boolean column of that name tells which rows changed."""
    targets = [(table, column)] + [(c, fk) for c, fk, p, pk, cascade in edges
                                   if cascade and p == table and pk == column]
    out = dict(tables)
    for name, col in targets:
        df = out[name]
        m = mapping.select(F.col("old").alias(col), F.col("new").alias("_new"))
        joined = df.join(m, col, "left")
        cols = [F.coalesce(F.col("_new"), F.col(col)).alias(col) if c == col else F.col(c)
                for c in df.columns]
        if mark:
            cols.append(F.col("_new").isNotNull().alias(mark))
        out[name] = joined.select(*cols)
    return out
