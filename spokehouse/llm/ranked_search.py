"""Ranked lexical search over a grid of terms and documents, kept as a K2-treap.

A row of the grid is a term, a column a document, and a filled cell holds how much the term adds to
the document's score. The grid is split in four again and again; a quarter without filled cells
is left out, and each of the others keeps the greatest value inside it. A search follows the rows of all
its terms at once, down into ever shorter ranges of documents, and takes the range with the
highest possible score first. It ends when no range left can reach the results it has.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.textops import hash_words, slices
from spokehouse.session import new_run_folder

GRID_DOCUMENTS = 1 << 13
GRID_CELLS = 1 << 19
TERMS_AT_ONCE = 1_000_000  # terms of the items that are searched in one pass over the documents
RANGES_AT_ONCE = 64
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_TERMS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_ONES = np.array([bin(mask).count("1") for mask in range(16)], np.int8)
HITS = "item long, doc_id long, score long"


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the hashes of each item's distinct terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds, _, _ = hash_words(batch["text"], gap=_BETWEEN_TERMS)
            terms = [np.unique(hashes[low:high]).view(np.int64) for low, high in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["item_id"].cast(pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                                             names=["item_id", "terms"])

    return items.select("item_id", "text").where("item_id IS NOT NULL").mapInArrow(run, "item_id long, terms array<long>")


def write_grids(docs: DataFrame, asked: np.ndarray, folder: str) -> None:
    """Write how often each asked term occurs in each document, ``GRID_DOCUMENTS`` documents a row.

    ``found`` and ``words`` are the documents with terms and all their terms; they count rows without
    an id, too. Columns are in the order of ids. Asked terms must be sorted.
    """
    names = ["found", "words", "ids", "sizes", "rows", "columns", "times"]

    def grid(parts: list[tuple[np.ndarray, ...]], found: int, words: int) -> pa.RecordBatch:
        ids, sizes = (np.concatenate([part[n] for part in parts]) for n in (0, 1))
        first = np.cumsum([0] + [len(part[0]) for part in parts])
        columns = np.concatenate([part[3] + at for part, at in zip(parts, first)])
        rows, times = (np.concatenate([part[n] for part in parts]) for n in (2, 4))
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        values = [ids[order], sizes[order], rows.astype("<i4"), place[columns].astype("<i4"), times]
        return pa.RecordBatch.from_arrays([pa.array([found]), pa.array([words]),
                                           *[pa.array([v.tobytes()], pa.binary()) for v in values]], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, found, words, documents, cells = [], 0, 0, 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds, _, _ = hash_words(part["text"], gap=_BETWEEN_TERMS)
                sizes = np.diff(bounds)
                found, words = found + np.count_nonzero(sizes), words + len(hashes)
                row = np.minimum(np.searchsorted(asked, hashes), max(len(asked) - 1, 0))
                hit = np.flatnonzero(asked[row] == hashes) if len(asked) else row[:0]
                column = np.repeat(np.arange(len(sizes)), sizes)[hit]
                cell, times = np.unique(column * len(asked) + row[hit], return_counts=True)
                has_id = np.array(part["doc_id"].is_valid())
                column, row = np.divmod(cell, max(len(asked), 1))
                keep = has_id[column]
                number = np.cumsum(has_id) - 1  # rows without an id are left out of the columns
                ids = np.array(part["doc_id"].cast(pa.int64()).drop_null(), np.int64)
                parts.append((ids, sizes[has_id].astype(np.int64), row[keep], number[column[keep]], times[keep].astype("<i8")))
                documents, cells = documents + len(ids), cells + len(cell)
                if documents >= GRID_DOCUMENTS or cells >= GRID_CELLS:
                    yield grid(parts, found, words)
                    parts, found, words, documents, cells = [], 0, 0, 0, 0
        if parts:
            yield grid(parts, found, words)

    schema = "found long, words long, ids binary, sizes binary, rows binary, columns binary, times binary"
    docs.select("doc_id", "text").mapInArrow(run, schema).write.parquet(folder)


def document_counts(grids: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each asked term occurs. Each task sums its grids first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms, np.int64)
        for batch in batches:
            for rows in batch["rows"]:
                counts += np.bincount(np.frombuffer(rows.as_py(), "<i4"), minlength=terms)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["term", "n"])

    counts = np.zeros(terms, np.int64)
    for term, n in grids.select("rows").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


class Treap:
    """The filled cells of a grid, from the whole down to single cells.

    For each level: the greatest value inside each quarter that holds any, which of its own quarters hold
    any (as four bits), and where these begin on the next level. The last entry of a level stands for
    all that is empty.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, levels: int):
        self.levels = levels
        codes = np.zeros(len(rows), np.int64)
        for bit in range(levels):
            codes |= ((rows >> bit & 1) << 2 * bit + 1) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(codes)
        codes, most = codes[order], values[order]
        self.most, self.held, self.first = [np.append(most, 0)], [], []
        for _ in range(levels):
            above = codes >> 2
            begins = np.flatnonzero(np.diff(above, prepend=-1))
            held = np.bitwise_or.reduceat(1 << (codes & 3), begins)
            codes, most = above[begins], np.maximum.reduceat(most, begins)
            self.most.insert(0, np.append(most, 0))
            self.held.insert(0, np.append(held, 0))
            self.first.insert(0, np.append(begins, 0))

    def below(self, level: int, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The entries for one quarter of each node, on the next level; -1 if it is empty."""
        held = self.held[level][nodes]
        ahead = self.first[level][nodes] + _ONES[held & ((1 << quarter) - 1)]
        return np.where(held >> quarter & 1, ahead, -1)


class Best:
    """The ``k`` highest scores so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def may_enter(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if len(self.ids) < self.k:
            return scores > 0
        last = self.scores[-1]
        return (scores > last) | ((scores == last) & (ids < self.ids[-1]))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search(treap: Treap, ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents of a grid with the highest sums of weighted values in ``rows``."""
    start = np.zeros((1, len(rows)), np.int64)
    bound = treap.most[0][start] @ weights
    queue = [(-int(bound[0]), 0, 0, start, bound, np.zeros(1, np.int64))]
    while queue:
        _, _, level, nodes, bounds, begins = heapq.heappop(queue)
        width = 1 << (treap.levels - level)
        open_ranges = best.may_enter(bounds, ids[begins * width])
        if not open_ranges.any():
            continue
        nodes, begins = nodes[open_ranges], begins[open_ranges]
        if level == treap.levels:
            best.add(bounds[open_ranges], ids[begins])
            continue
        upper = (rows >> (treap.levels - level - 1) & 1) << 1
        nodes = np.concatenate([treap.below(level, nodes, upper), treap.below(level, nodes, upper + 1)])
        begins = np.concatenate([2 * begins, 2 * begins + 1])
        bounds = treap.most[level + 1][nodes] @ weights
        held = np.flatnonzero(bounds)
        held = held[np.lexsort((begins[held], -bounds[held]))]
        for at in range(0, len(held), RANGES_AT_ONCE):
            part = held[at:at + RANGES_AT_ONCE]
            queue_entry = (-int(bounds[part[0]]), int(begins[part[0]]) * width // 2, level + 1, nodes[part], bounds[part], begins[part])
            heapq.heappush(queue, queue_entry)


def search_grids(grids: DataFrame, items: list[np.ndarray], weights: np.ndarray, found: int, words: int, k: int) -> DataFrame:
    """(item, doc_id, score): the ``k`` best documents of each item, from every task's grids."""
    wanted = [(number, rows[weights[rows] > 0]) for number, rows in enumerate(items)]
    wanted = [(number, rows) for number, rows in wanted if len(rows)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = {number: Best(k) for number, _ in wanted}
        for batch in batches:
            for grid in range(batch.num_rows):
                ids, sizes, rows, columns, times = (
                    np.frombuffer(batch[name][grid].as_py(), kind) for name, kind in
                    (("ids", "<i8"), ("sizes", "<i8"), ("rows", "<i4"), ("columns", "<i4"), ("times", "<i8")))
                if not len(rows):
                    continue
                # Whole numbers without a limit: 50 * size * found can leave 64 bits in a large corpus.
                damping = np.array([50 + 50 * size * found // words for size in sizes.tolist()])
                values = 1_000_000_000 * times // (1000 * times + 20 * damping[columns])
                levels = max(len(weights) - 1, len(ids) - 1, 1).bit_length()
                treap = Treap(rows.astype(np.int64), columns.astype(np.int64), values, levels)
                for number, terms in wanted:
                    search(treap, ids, terms, weights[terms], results[number])
        numbers = np.repeat(list(results), [len(best.ids) for best in results.values()])
        yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), *[
            pa.array(np.concatenate([np.zeros(0, np.int64), *[getattr(best, name) for best in results.values()]]))
            for name in ("ids", "scores")]], names=["item", "doc_id", "score"])

    return grids.mapInArrow(run, HITS)


def term_weight(found: int, documents: int) -> int:
    """How much a term counts that occurs in so many of the ``found`` documents."""
    return math.floor(1000 * math.log((2 * found + 2) / (2 * documents + 1)))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    A document's score adds up, over the item's distinct terms, the term's weight (higher for rare terms)
    times a value that grows with its occurrences and falls with the document's length, in whole
    numbers. Equal scores are ranked by ascending doc_id. Items get fewer than ``k`` documents if
    fewer share a term with them. NULL and empty texts have no terms. Items that share an id are
    searched as one; items without an id are left out. Documents without an id count in the
    weights but are never returned, and rows that share an id are ranked one by one. Other columns
    are not used.

    Items are searched in passes over the documents, so that the terms of one pass stay within
    ``TERMS_AT_ONCE`` on average.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "search")
    item_terms(items).write.parquet(f"{folder}/items")
    asked = spark.read.parquet(f"{folder}/items")
    passes = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE + 1
    results = [_one_pass(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number), f"{folder}/{number}", k)
               for number in range(passes)]
    hits = results[0]
    for more in results[1:]:
        hits = hits.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _one_pass(docs: DataFrame, asked: DataFrame, folder: str, k: int) -> DataFrame:
    spark, terms = docs.sparkSession, {}
    for item_id, hashes in asked.collect():
        terms[item_id] = np.union1d(terms.get(item_id, np.zeros(0, np.int64)), np.array(hashes, np.int64))
    distinct = np.unique(np.concatenate([np.zeros(0, np.int64), *terms.values()]).view(np.uint64))
    write_grids(docs, distinct, f"{folder}/grids")
    grids = spark.read.parquet(f"{folder}/grids")
    found, words = grids.agg(F.sum("found"), F.sum("words")).first()
    counts = document_counts(grids, len(distinct))
    weights = np.array([term_weight(found or 0, n) for n in counts.tolist()], np.int64)
    rows = [np.searchsorted(distinct, held.view(np.uint64)) for held in terms.values()]
    hits = search_grids(grids, rows, weights, found or 0, words or 1, k)
    names = spark.createDataFrame(list(enumerate(terms)), "item long, item_id long")
    return hits.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
