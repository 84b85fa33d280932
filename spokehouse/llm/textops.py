"""Vectorised word arithmetic on Arrow string columns, shared by the text operators.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; A to Z count as
their lower-case letters. Words are represented by 64-bit hashes, so that one numpy pass
replaces a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SALT = np.random.default_rng(20160101).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def utf8_size(text: Column) -> Column:
    """Bytes of a text in UTF-8; 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id's decimal text, modulo ``buckets``; the usual hold-out rule."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets


def slices(batch: pa.RecordBatch, column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``limit`` bytes; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield batch.slice(start, row - start)
            total, start = 0, row
        total += size
    if batch.num_rows > start:
        yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column in one array, and where each text begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for ``size`` positions."""
    if not _powers or len(_powers["up"]) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def word_spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words begin and end; a text's end also ends its last word. ``gap``
    tells for each byte whether it lies between words."""
    inside = ~gap[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hash_words(texts: pa.Array, fold_case: bool = True, gap: np.ndarray = _GAP
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order; ``bounds`` such that text i has the words
    ``bounds[i]:bounds[i + 1]``; and the words' byte positions (start, end) in the column."""
    data, offsets = text_bytes(texts)
    salt = _SALT[_LOWER] if fold_case else _SALT
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none
    starts, ends = word_spans(data, offsets, gap)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # whole words at a time, to keep temporary arrays small
        last = max(int(np.searchsorted(ends, starts[first] + _SEGMENT, "right")), first + 1)
        low, high = int(starts[first]), int(ends[last - 1])
        up, down = _power_tables(max(high - low, _SEGMENT))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(salt[data[low:high]] * up[:high - low], out=sums[1:])
        at = starts[first:last] - low
        hashes[first:last] = (sums[ends[first:last] - low] - sums[at]) * down[at]
        first = last
    return mix(hashes), np.searchsorted(starts, offsets), starts, ends


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words. A text with
    fewer words has its whole sequence as its only run, and one without words has none."""
    runs = window_hashes(hashes, width)
    found = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= width:
            found.append(np.unique(runs[low:high - width + 1]))
        elif high > low:
            found.append(window_hashes(hashes[low:high], high - low) + np.uint64(high - low))
        else:
            found.append(hashes[:0])
    return found


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words of the column."""
    count = max(len(hashes) - width + 1, 0)
    runs = np.zeros(count, np.uint64)
    for step in range(width):
        runs = (runs + hashes[step:step + count]) * np.uint64(0xD6E8FEB86659FD93)
        runs ^= runs >> np.uint64(32)
    return runs


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of all runs, one run after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class HashIndex:
    """Numbers 64-bit hashes in the order in which they are added; an open-addressed table that
    doubles when it is half full."""

    def __init__(self, bits: int):
        self.size = 0
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.numbers = np.full(1 << bits, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        rows, slots, wanted = np.arange(len(hashes)), (hashes >> np.uint64(64 - self.bits)).astype(np.int64), hashes
        while len(rows):
            numbers = self.numbers[slots]
            hit = self.keys[slots] == wanted
            found[rows] = np.where(hit, numbers, -1)
            on = ~hit & (numbers >= 0)
            rows, slots, wanted = rows[on], (slots[on] + 1) & ((1 << self.bits) - 1), wanted[on]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number new, distinct hashes."""
        numbers = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        if 2 * self.size > len(self.keys):
            held = self.numbers >= 0
            hashes, numbers = np.append(self.keys[held], hashes), np.append(self.numbers[held], numbers)
            self._clear(max(self.bits + 1, (2 * self.size).bit_length()))
        self._place(hashes, numbers)

    def _place(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = self.numbers[slots] < 0
            self.numbers[slots[free]] = numbers[free]
            placed = free & (self.numbers[slots] == numbers)
            self.keys[slots[placed]] = hashes[placed]
            on = ~placed
            hashes, numbers, slots = hashes[on], numbers[on], (slots[on] + 1) & ((1 << self.bits) - 1)
