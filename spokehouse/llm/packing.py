"""Best-fit packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.bpe import WordTable, load_merges
from spokehouse.llm.textops import hash_words, ragged, slices, text_bytes
from spokehouse.session import new_run_folder

# How word-level tokenizers split a text before they merge.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECES = "doc_id long, piece int, start long, length long, ids binary"
SEQUENCES = ("sequence_id long, tokens array<int>, "
             "pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>")
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

ROWS_AT_ONCE = 512


class OpenBins:
    """Best-fit packing with a bounded number of open bins.

    Bins are kept by their free space, and a bitset has a 1 for every free space that some
    bin has, so the tightest bin that an item fits is found by bit operations. When an item
    fits nowhere and all bins are in use, the fullest bin closes first.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free: dict[int, list[list]] = defaultdict(list)
        self.bits, self.count = 0, 0

    def _take(self, free: int) -> list:
        found = self.free[free].pop()
        if not self.free[free]:
            self.bits ^= 1 << free
        return found

    def _put(self, items: list, free: int) -> None:
        self.free[free].append(items)
        self.bits |= 1 << free

    def add(self, item: object, size: int) -> list | None:
        """Place an item; returns the items of the bin that had to close, if any."""
        closed, fitting = None, self.bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            items = self._take(free)
        else:
            if self.count == self.limit:
                closed = self._take((self.bits & -self.bits).bit_length() - 1)
                self.count -= 1
            free, items = self.capacity, []
            self.count += 1
        items.append((item, self.capacity - free))
        self._put(items, free - size)
        return closed

    def rest(self) -> Iterator[tuple[list, int]]:
        """The bins still open, with their free space, fullest first."""
        for free in sorted(self.free):
            for items in self.free[free]:
                yield items, free


@cache
def word_encoder(tokenizer_path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function that encodes a column of texts, for tokenizers that drop white space, compose
    and lower-case characters and mark the ends of words. It returns all ids and, for each
    text, where its ids begin and end.

    Such a tokenizer treats the stretches between white space apart from each other, so each
    distinct stretch is encoded once and looked up afterwards. Texts with the tokenizer's
    special strings go through the tokenizer itself.
    """
    merges = load_merges(tokenizer_path)
    table = WordTable(merges, PRE_TOKENS)
    special = "|".join(map(regex.escape, merges.special)) or r"[^\s\S]"

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        odd = pc.fill_null(pc.match_substring_regex(texts, special), False)
        plain = pc.if_else(odd, "", texts)
        hashes, bounds, starts, ends = hash_words(plain, fold_case=False)
        raw = text_bytes(plain)[0].tobytes()

        def words(at: np.ndarray) -> list[str]:
            joined = b"\n".join(raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())).decode()
            joined = joined if joined.isascii() else normalize("NFC", joined)
            return ("".join(map(str.lower, joined)) if "\u03a3" in joined else joined.lower()).split("\n")

        numbers = table.numbers(hashes, words)
        counts = table.counts[numbers]
        ids = table.ids[ragged(table.starts[numbers], counts)].astype("<u4")
        ends_at = np.concatenate([[0], np.cumsum(counts)])[bounds]
        for row in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
            own = merges.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids
            ids = np.insert(ids, ends_at[row], own)
            ends_at[row + 1:] += len(own)
        return ids, ends_at

    return encode


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of a document: its place in the document, length and ids.

    A document is its token ids and then ``end_id``. Only documents longer than ``capacity``
    are cut, into pieces of that length; the last piece may be shorter. A NULL text is empty.
    Ids take two bytes each where all fit, and four otherwise.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                ids, bounds = encode(part["text"])
                kind = np.dtype("<u2" if max(ids.max(initial=0), end_id) < 1 << 16 else "<u4")
                size, end = kind.itemsize, np.array([end_id], kind).tobytes()
                raw, bounds = ids.astype(kind).tobytes(), (size * bounds).tolist()
                for doc_id, low, high in zip(part["doc_id"].to_pylist(), bounds, bounds[1:]):
                    ids = raw[low:high] + end
                    for piece, at in enumerate(range(0, len(ids), size * capacity)):
                        cut = ids[at:at + size * capacity]
                        rows.append((doc_id, piece, at // size, len(cut) // size, cut))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)], names=_PIECE_NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def pack_pieces(pieces: DataFrame, capacity: int, open_bins: int = 4096,
                pieces_per_task: int = 20_000) -> DataFrame:
    """Pack rows of (doc_id, piece, start, length, ids) into sequences, one row for each.

    Rows are dealt at random to tasks of about ``pieces_per_task`` rows, and each task packs its
    share online with ``open_bins`` open bins, largest pieces first. Each task may leave a few
    bins partly filled, which is a negligible share of the sequences that it makes. Sequence
    numbers are unique but have gaps.
    """
    spark = pieces.sparkSession
    folder = new_run_folder(spark, "pieces")
    pieces.write.parquet(folder)
    stored = spark.read.parquet(folder)
    tasks = max(1, round(stored.count() / pieces_per_task))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bins, number = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        full: list[list] = []

        def flush() -> pa.RecordBatch:
            nonlocal number
            made = sequence_rows(full, number)
            number += len(full)
            full.clear()
            return made

        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                for row in zip(*(batch[name].slice(at, ROWS_AT_ONCE).to_pylist() for name in _PIECE_NAMES)):
                    closed = bins.add(row, row[3])
                    if closed:
                        full.append(closed)
                if full:
                    yield flush()
        for items, _ in bins.rest():
            full.append(items)
            if len(full) == ROWS_AT_ONCE:
                yield flush()
        if full:
            yield flush()

    dealt = stored.select(*_PIECE_NAMES).repartition(tasks, F.xxhash64("doc_id", "piece"))
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(run, SEQUENCES)


def sequence_rows(bins: list[list], number: int) -> pa.RecordBatch:
    """The filled bins as rows of ``SEQUENCES``, numbered from ``number``."""
    placed = [(*row[:4], offset) for items in bins for row, offset in items]
    tokens = [np.frombuffer(row[4], "<u2" if len(row[4]) == 2 * row[3] else "<u4").astype(np.int32)
              for items in bins for row, _ in items]
    sizes = [sum(row[3] for row, _ in items) for items in bins]
    fields = [pa.array(c, t) for c, t in zip(zip(*placed), _PLACE_TYPES)]
    pieces = pa.StructArray.from_arrays(fields, ["doc_id", "piece", "start", "length", "offset"])
    return pa.RecordBatch.from_arrays(
        [pa.array(range(number, number + len(bins)), pa.int64()),
         pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), np.concatenate(tokens)),
         pa.ListArray.from_arrays(np.cumsum([0, *map(len, bins)], dtype=np.int32), pieces)],
        names=["sequence_id", "tokens", "pieces"])


_PLACE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def piece_places(sequences: DataFrame) -> DataFrame:
    """Where each piece of each document lies in packed sequences, with a checksum of the tokens
    that stand there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pieces = batch["tokens"], batch["pieces"]
            doc_id, piece, start, length, offset = pieces.flatten().flatten()
            counts = np.diff(pieces.offsets.to_numpy())
            lows = np.repeat(tokens.offsets.to_numpy()[:-1], counts) + offset.to_numpy()
            raw = tokens.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(lows.tolist(), (lows + length.to_numpy()).tolist())]
            yield pa.RecordBatch.from_arrays(
                [doc_id, piece, start, length, pa.array(sums, pa.int64()),
                 pa.array(np.repeat(batch["sequence_id"].to_numpy(), counts)), offset],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return sequences.select("sequence_id", "tokens", "pieces").mapInArrow(run, PLACES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """The documents as packed training sequences of at most ``capacity`` tokens.

    Returns sequence_id, tokens, and pieces: which part of which document begins at which offset
    of the sequence. Every row of ``docs`` is packed: a NULL or empty text is a piece of one
    token, repeated rows are packed as often as they occur, and an empty table gives an empty
    result. Other columns are not used.
    """
    return pack_pieces(tokenized_pieces(docs, tokenizer_path, capacity, end_id), capacity)
