"""Exact top-k search with a vector-approximation file.

Every vector is stored twice: as one byte per component, naming the cell of a grid that it
lies in, and exactly. A search scans the small cells only, which bound every score from both
sides. Exact vectors are then read in the order of their bounds until no unread vector can
reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.session import new_run_folder

CELLS = 256
CHUNK_ROWS = 4096
BLOCK_QUERIES = 8192  # that meet a chunk of cells together, so that the cells are copied rarely
QUERY_ROWS = 512  # of them, scored at a time
FIRST_READ = 4  # times k: exact vectors read per query before the bounds are tightened


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; NULL if the vector or a component is NULL or not
    finite, or if it has no components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector, with its ``keep`` smallest ids.

    No more copies of a vector can appear in a list of ``keep`` results. Copies are thinned in
    salted groups first, so that a vector that many rows share is spread over tasks.
    """
    def smallest(ids: Column) -> Column:
        return F.slice(F.array_sort(ids), 1, keep)

    salt = F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt")
    thinned = vectors.groupBy("vector", salt).agg(smallest(F.collect_list("vec_id")).alias("ids"))
    return thinned.groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"))


def _rows(column: pa.Array, dtype: str) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.array([np.frombuffer(v, dtype) for v in column.to_pylist()])


def write_cells(stored: DataFrame, low: list[int], step: list[int], folder: str) -> None:
    """Write the approximation file: ``CHUNK_ROWS`` vectors a row, one byte per component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                values = np.array(part["vector"].flatten()).reshape(part.num_rows, -1)
                # Unsigned differences are right even where the range leaves 64 bits.
                above = values.view(np.uint64) - np.array(low, np.int64).view(np.uint64)
                cells = (above // np.array(step, np.uint64)).astype(np.uint8)
                ids = np.array(part["first_id"], "<i8")
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([cells.tobytes()])],
                                                 names=["ids", "cells"])

    stored.select("first_id", "vector").mapInArrow(run, "ids binary, cells binary").write.parquet(folder)


def score_bounds(wanted: np.ndarray, floor: np.ndarray, ceiling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the most that each query can score with vectors between ``floor`` and ``ceiling``,
    within 64 bits. Bounds too large for exact doubles are widened by more than their rounding error."""
    up, down = np.maximum(wanted, 0), np.minimum(wanted, 0)
    least = up @ floor.T + down @ ceiling.T
    most = up @ ceiling.T + down @ floor.T
    farthest = np.maximum(np.abs(floor), np.abs(ceiling))
    if np.abs(wanted).max(initial=0) * farthest.max(initial=0) * wanted.shape[1] >= 2.0 ** 52:
        error = np.abs(wanted) @ farthest.T * 2.0 ** -40
        least, most = least - error, most + error
    return np.clip(least, -2.0 ** 63, 2.0 ** 63), np.clip(most, -2.0 ** 63, 2.0 ** 63)


def scan_cells(cells: DataFrame, queries: DataFrame, low: list[int], step: list[int], keep: int) -> DataFrame:
    """Candidates (query, id, most) with the most that each can score, from all cells.

    Each block of queries meets each chunk of cells once. A vector is left out only if ``keep``
    others of its chunk are sure to score higher.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                codes = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1)
                floor = codes * np.array(step, np.float64) + np.array(low, np.float64)
                ceiling = floor + np.array(step, np.float64) - 1
                asked = np.frombuffer(row["queries"], "<i8")
                vectors = np.frombuffer(row["vectors"], "<i8").reshape(-1, codes.shape[1])
                for at in range(0, len(asked), QUERY_ROWS):
                    least, most = score_bounds(vectors[at:at + QUERY_ROWS].astype(np.float64), floor, ceiling)
                    sure = np.partition(least, -keep, 1)[:, -keep] if len(ids) > keep else least.min(1)
                    query, found = np.nonzero(most >= sure[:, None])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked[at + query]), pa.array(ids[found]), pa.array(most[query, found])],
                        names=["query", "first_id", "most"])

    blocks = queries.count()
    met = cells.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return met.join(queries, "block").mapInArrow(run, "query long, first_id long, most double")


def exact_scores(pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """Read the exact vectors of candidate pairs and compute their inner products. Where a term or a
    sum leaves 64 bits, the product in doubles counts, held within 64 bits."""
    there = stored.select("first_id", "vector", "ids")
    here = stored.select(F.col("first_id").alias("query"), F.col("vector").alias("_wanted"))
    exact = F.aggregate(F.zip_with("vector", "_wanted", F.try_multiply), F.lit(0).cast("long"), F.try_add)
    rounded = F.aggregate(F.zip_with("vector", "_wanted", lambda a, b: a.cast("double") * b), F.lit(0.0),
                          lambda total, x: total + x)
    product = F.coalesce(exact, F.floor(rounded))
    return pairs.select("query", "first_id").join(there, "first_id").join(here, "query").select(
        "query", "ids", product.alias("score"))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every query row the ``k`` other rows with the highest integer inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as floor(256 x). Returns
    query_id, rank, vec_id and score; ties go to the smaller vec_id, and a query with fewer
    than ``k`` others gets them all. Rows without an id or with an unusable vector take no part,
    repeated ids count as separate rows but never match themselves, and vectors are compared
    only with vectors of the same length. Components and scores beyond 64 bits count as the
    largest or smallest 64-bit number.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "vectors")
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sound.where("vector IS NOT NULL AND vec_id IS NOT NULL").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    keep = k + 1  # a query's own row is dropped at the end
    distinct_vectors(rows, keep).withColumn("first_id", F.element_at("ids", 1)).write.parquet(f"{folder}/exact")
    sizes = spark.read.parquet(f"{folder}/exact").groupBy(F.size("vector")).count().collect()
    results = [_top_of_size(rows, folder, size, k) for size in sorted(r[0] for r in sizes)]
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _top_of_size(rows: DataFrame, folder: str, size: int, k: int) -> DataFrame:
    spark, keep = rows.sparkSession, k + 1
    stored = spark.read.parquet(f"{folder}/exact").where(F.size("vector") == size)
    ends = stored.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), F.max("col")).collect()
    low = [least for _, least, _ in sorted(ends)]
    step = [-(-(high - least + 1) // CELLS) for _, least, high in sorted(ends)]
    write_cells(stored, low, step, f"{folder}/cells-{size}")

    asked = rows.where(F.col("is_query") & (F.size("vector") == size)).select("vec_id", "vector")
    named = stored.select("first_id", "vector").join(asked, "vector").select("vec_id", "first_id", "vector")
    named.write.parquet(f"{folder}/queries-{size}")
    named = spark.read.parquet(f"{folder}/queries-{size}")

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_QUERIES):
                part = batch.slice(at, BLOCK_QUERIES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.array(part["first_id"], "<i8").tobytes()]),
                     pa.array([np.array(part["vector"].flatten(), "<i8").tobytes()])], names=["queries", "vectors"])

    once = named.groupBy("first_id").agg(F.first("vector").alias("vector"))
    blocks = once.mapInArrow(block, "queries binary, vectors binary")
    blocks.write.parquet(f"{folder}/blocks-{size}")
    blocks = spark.read.parquet(f"{folder}/blocks-{size}")
    # One window numbers the blocks by a short key; the vectors themselves don't pass through it.
    key = F.xxhash64("queries").alias("_key")
    numbers = blocks.select(key).withColumn("block", F.row_number().over(Window.orderBy("_key")) - 1)
    blocks = blocks.withColumn("_key", key).join(numbers, "_key").drop("_key")

    scan_cells(spark.read.parquet(f"{folder}/cells-{size}"), blocks, low, step, keep).write.parquet(f"{folder}/found-{size}")
    found = spark.read.parquet(f"{folder}/found-{size}")
    order = Window.partitionBy("query").orderBy(F.desc("most"), "first_id")
    found = found.withColumn("turn", F.row_number().over(order))
    early = exact_scores(found.where(F.col("turn") <= FIRST_READ * keep), stored)
    early.write.parquet(f"{folder}/early-{size}")
    early = spark.read.parquet(f"{folder}/early-{size}")
    # With ``keep`` exact scores known, only vectors whose bound reaches the least of them count.
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    sure = early.withColumn("n", F.row_number().over(best)).where(F.col("n") == keep).select("query", "score")
    late = found.where(F.col("turn") > FIRST_READ * keep).join(sure, "query").where("most >= score")
    scored = early.unionByName(exact_scores(late, stored))

    ranked = scored.select("query", "score", F.explode("ids").alias("vec_id")).withColumn(
        "n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("n") <= keep)
    asked = named.select(F.col("vec_id").alias("query_id"), F.col("first_id").alias("query")).distinct()
    others = asked.join(ranked, "query").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
