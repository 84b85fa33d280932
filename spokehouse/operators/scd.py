"""Slowly changing dimension merges, types 0 to 3.

Each function takes the dimension as stored and the source rows of one load, and returns
the complete new dimension. No function removes a dimension row. Every merge is one full
outer join on the natural key (a shuffle on that key); comparisons are null-safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.keys import assign_keys, max_key
from spokehouse.session import written


def _present(alias: str, key: str) -> Column:
    return F.col(f"{alias}.{key}").isNotNull()


def scd0(dim: DataFrame, src: DataFrame, key: str) -> DataFrame:
    """Type 0: insert unseen keys; stored rows never change."""
    unseen = src.join(dim.select(key), key, "left_anti").select(*dim.columns)
    return dim.unionByName(unseen)


def scd1(dim: DataFrame, src: DataFrame, key: str, overwrite: list[str]) -> DataFrame:
    """Type 1: insert unseen keys; overwrite ``overwrite`` columns from the source, NULL
    included; every other column keeps its first value; keys absent from the source stay."""
    d, s = dim.alias("d"), src.alias("s")
    joined = d.join(s, F.col(f"d.{key}") == F.col(f"s.{key}"), "full_outer")
    in_src, in_dim = _present("s", key), _present("d", key)
    cols = []
    for c in dim.columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"d.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in overwrite:
            cols.append(F.when(in_src, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c))
        else:
            cols.append(F.when(in_dim, F.col(f"d.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(cols)


def scd2(dim: DataFrame, src: DataFrame, key: str, tracked: list[str], surrogate: str,
         as_of: dt.date, source_key: str | None = None, reopen_returning: bool = True,
         start_col: str = "start_date", finish_col: str = "finish_date",
         flag_col: str = "current_flag") -> DataFrame:
    """Type 2: version rows on a change of ``tracked`` columns.

    ``dim`` holds versions keyed by ``surrogate`` with the natural key in ``source_key``
    (default ``key``); ``src`` holds one row per natural key in ``key``. A current version
    whose tracked values equal the source (NULL equal to NULL) is kept, whatever else
    changed. A differing one is closed (finish = ``as_of``, flag off) and a version with
    all source attributes opens. A current version without a source row is closed. A
    source row without a current version opens a version; when ``reopen_returning`` is
    false, only keys never seen before do. Closed rows never change. New versions get
    keys after the largest existing one, in natural-key order.
    """
    nat = source_key or key
    as_of_lit = F.lit(as_of)
    closed = dim.where(~F.col(flag_col))
    current = dim.where(F.col(flag_col))
    s = src.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in src.columns],
                   F.lit(True).alias("_in_src"))
    j = current.join(s, current[nat] == s["_k"], "full_outer")
    has_cur = F.col(surrogate).isNotNull()
    has_src = F.col("_in_src").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    j = j.withColumn("_state", F.when(has_cur & has_src & same, "keep")
                     .when(has_cur & has_src, "change")
                     .when(has_cur, "delete")
                     .otherwise("new"))
    j = written(j, "versions")  # four branches follow; the join runs once
    dim_cols = dim.columns
    kept = j.where(F.col("_state") == "keep").select(*dim_cols)
    closing = j.where(F.col("_state").isin("change", "delete")).select(
        *[as_of_lit.alias(c) if c == finish_col else
          F.lit(False).alias(c) if c == flag_col else F.col(c) for c in dim_cols])
    source_cols = [F.col(f"_s_{c}").alias(c) for c in src.columns]
    changed = j.where(F.col("_state") == "change").select(*source_cols)
    arriving = j.where(F.col("_state") == "new").select(*source_cols)
    if not reopen_returning:
        seen = closed.select(F.col(nat).alias(key)).distinct()
        arriving = arriving.join(seen, key, "left_anti")
    opening = changed.unionByName(arriving)
    start = max_key(dim, surrogate)
    versions = assign_keys(opening, start, key, surrogate)
    new_rows = versions.select(*[
        F.col(surrogate) if c == surrogate else
        F.col(key).alias(c) if c == nat and nat != key else
        as_of_lit.alias(c) if c == start_col else
        F.lit(None).cast("date").alias(c) if c == finish_col else
        F.lit(True).alias(c) if c == flag_col else F.col(c) for c in dim_cols])
    return closed.unionByName(kept).unionByName(closing).unionByName(new_rows)


def scd3(dim: DataFrame, src: DataFrame, key: str, tracked: str, previous_col: str,
         current_col: str, effective_col: str, as_of: dt.date,
         absent_means_null: bool = False) -> DataFrame:
    """Type 3: keep the previous and the current value of ``tracked`` with the date of the
    last change.

    A new key gets (previous, effective, current) = (NULL, ``as_of``, value). A known key
    whose value differs null-safely gets (old current, ``as_of``, value). No change, or
    absence from the source, leaves the row as it is; with ``absent_means_null`` an absent
    key counts as a change to NULL. All other columns keep their first values.
    """
    other = [c for c in dim.columns if c not in (key, previous_col, current_col, effective_col)]
    d = dim.alias("d")
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in src.columns],
                   F.lit(True).alias("_in_src")).alias("s")
    j = d.join(s, F.col(f"d.{key}") == F.col(f"_s_{key}"), "full_outer")
    in_dim = F.col(f"d.{key}").isNotNull()
    in_src = F.col("_in_src").isNotNull()
    incoming = F.col(f"_s_{tracked}")
    if absent_means_null:
        incoming = F.when(in_src, incoming)
        considered = in_src | in_dim
    else:
        considered = in_src
    changed = in_dim & considered & ~F.col(f"d.{current_col}").eqNullSafe(incoming)
    cols = {key: F.coalesce(F.col(f"d.{key}"), F.col(f"_s_{key}"))}
    for c in other:
        cols[c] = F.when(in_dim, F.col(f"d.{c}")).otherwise(F.col(f"_s_{c}"))
    cols[previous_col] = (F.when(~in_dim, F.lit(None))
                          .when(changed, F.col(f"d.{current_col}"))
                          .otherwise(F.col(f"d.{previous_col}")))
    cols[effective_col] = (F.when(~in_dim | changed, F.lit(as_of))
                           .otherwise(F.col(f"d.{effective_col}")))
    cols[current_col] = (F.when(~in_dim | changed, incoming)
                         .otherwise(F.col(f"d.{current_col}")))
    return j.select(*[cols[c].cast(dim.schema[c].dataType).alias(c) for c in dim.columns])
