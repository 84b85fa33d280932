"""Fill-in-the-middle training texts, cut by a piecewise-linear rank index.

A text is cut at two of its characters, but stored as UTF-8, where characters take one to four
bytes. The index maps a character's number to its byte: straight segments, fitted so that none
is off by more than a byte-sized residual, predict the place, and the stored residual corrects it
exactly. It takes little more than one byte per character and finds all cuts of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.textops import slices, text_bytes

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
ERROR = 127
WINDOW = 1 << 18


def fit_segments(places: np.ndarray) -> tuple[list[int], list[float], np.ndarray]:
    """Straight lines through ascending ``places``: where each begins, its slope, and what is left.

    A line runs from its first place to its last. If a place lies more than ``ERROR`` off it, the
    line is split in two.
    """
    starts, slopes = [], []
    residuals, open_parts = np.zeros(len(places), np.int8), [(0, len(places))]
    while open_parts:
        low, high = open_parts.pop()
        slope = (int(places[high - 1]) - int(places[low])) / max(high - low - 1, 1)
        off = places[low:high] - places[low] - np.floor(slope * np.arange(high - low)).astype(np.int64)
        if np.abs(off).max() > ERROR:
            middle = (low + high) // 2
            open_parts += [(middle, high), (low, middle)]
        else:
            residuals[low:high] = off
            starts.append(low)
            slopes.append(slope)
    return starts, slopes, residuals


class RankIndex:
    """The byte at which each character of UTF-8 data begins, by the character's number."""

    def __init__(self, data: np.ndarray):
        self.end, self.size = len(data), 0
        starts, bases, slopes, residuals = [], [], [], [np.zeros(0, np.int8)]
        for low in range(0, len(data), WINDOW):
            places = np.flatnonzero((data[low:low + WINDOW] & 0xC0) != 0x80) + low
            if len(places):
                begins, slope, left = fit_segments(places)
                starts += [self.size + at for at in begins]
                bases += places[begins].tolist()
                slopes += slope
                residuals.append(left)
                self.size += len(places)
        self.starts, self.bases, self.slopes = np.array(starts, np.int64), np.array(bases, np.int64), np.array(slopes)
        self.residuals = np.concatenate(residuals)

    def places(self, ranks: np.ndarray) -> np.ndarray:
        """Where the characters with these numbers begin; the end of the data for the number after the last."""
        found = np.full(len(ranks), self.end, np.int64)
        inside = ranks < self.size
        ranks = ranks[inside]
        line = np.searchsorted(self.starts, ranks, "right") - 1
        ahead = np.floor(self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)
        found[inside] = self.bases[line] + ahead + self.residuals[ranks]
        return found


def draws(doc_id: Column, seed: int, count: int = 4) -> Column:
    """Random whole numbers of 32 bits for an id, from the SHA-256 of ``seed:id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(count)])


def rearranged(part: pa.RecordBatch, plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    """The rows of a batch with ``text`` and ``draws`` in their training form."""
    data, offsets = text_bytes(part["text"])
    whole, ends = data.tobytes(), offsets.tolist()
    texts = [whole[low:high] for low, high in zip(ends[:-1], ends[1:])]
    sizes = np.array([np.count_nonzero((data[low:high] & 0xC0) != 0x80) for low, high in zip(ends[:-1], ends[1:])], np.int64)
    first, second, to_plain, to_suffix = np.array(part["draws"].flatten(), np.int64).reshape(-1, 4).T
    low, high = np.sort([first % (sizes + 1), second % (sizes + 1)], axis=0)
    before, index = np.cumsum(sizes) - sizes, RankIndex(data)
    cuts = np.stack([index.places(before + low), index.places(before + high)]) - offsets[:-1]

    forms, outputs = [], []
    for row, text in enumerate(texts):
        if not text or any(mark.encode() in text for mark in MARKS) or to_plain[row] % 100 >= 100 - plain_percent:
            forms.append("plain")
            outputs.append(text)
            continue
        start, end = cuts[:, row].tolist()
        prefix, suffix, middle = (mark.encode() + piece for mark, piece in
                                  zip(MARKS, (text[:start], text[end:], text[start:end])))
        suffix_first = to_suffix[row] % 100 < suffix_first_percent
        forms.append("spm" if suffix_first else "psm")
        outputs.append((suffix + prefix if suffix_first else prefix + suffix) + middle)
    plain = np.array([form == "plain" for form in forms], bool)
    return pa.RecordBatch.from_arrays(
        [part["doc_id"].cast(pa.int64()), pa.array(sizes), pa.array(forms, pa.string()), pa.array(low, mask=plain),
         pa.array(high - low, mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every document as a text to learn filling gaps from.

    Returns doc_id, n (characters), form, prefix_chars, middle_chars and output. Form ``psm`` is
    ``<P>prefix<S>suffix<M>middle``, form ``spm`` ``<S>suffix<P>prefix<M>middle``. ``plain`` texts stay
    as they are and have no cuts: ``plain_percent`` of all, empty and NULL texts (which become
    empty), and those that hold a mark already. The id and the seed alone decide cuts and form, so
    rows that share an id are drawn alike, and a NULL id is drawn as one more id. Other columns are
    not used.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield rearranged(part, plain_percent, suffix_first_percent)

    return docs.select("doc_id", "text", draws(F.col("doc_id"), seed).alias("draws")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(MARKS))  # nothing, then the parts in their order
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
