"""Byte-pair merges applied to many words at once.

Text corpora hold millions of distinct words, and calling a tokenizer for each of them costs
far more than the merges themselves. ``PairMerges`` reads the merge table of a tokenizer file
and applies it to a whole batch of words with numpy, giving the same ids. ``WordTable`` remembers the ids of words by the words' hashes.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import regex

from spokehouse.llm.textops import HashIndex, ragged

NO_MERGE = np.iinfo(np.int32).max
LONGEST = 48
_SLOTS = 20
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: the
    byte's own Latin-1 character if it is visible, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class PairMerges:
    """The merge table of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.tokenizer = Tokenizer.from_file(path)
        symbols = byte_symbols()
        self.inner = np.array([self.vocab[s] for s in symbols], np.int32)
        self.last = np.array([self.vocab[s + self.suffix] for s in symbols], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([self.vocab[x] for x in column], np.int64) for column in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.made = made.astype(np.int32)
        self.keys = [np.full(1 << _SLOTS, -1, np.int64) for _ in _MULTIPLIERS]
        self.ranks = [np.full(1 << _SLOTS, NO_MERGE, np.int32) for _ in _MULTIPLIERS]
        pair, rank = left << 20 | right, np.arange(len(pairs), dtype=np.int32)
        for level, (keys, ranks) in enumerate(zip(self.keys, self.ranks)):
            slot = self._slot(pair, level)
            keys[slot], ranks[slot] = pair, rank
            lost = keys[slot] != pair
            pair, rank = pair[lost], rank[lost]
        self.others = dict(zip(pair.tolist(), rank.tolist()))

    @staticmethod
    def _slot(pair: np.ndarray, level: int) -> np.ndarray:
        spread = pair.astype(np.uint64) * np.uint64(_MULTIPLIERS[level])
        return (spread >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The order in which each pair of ids merges; ``NO_MERGE`` if it never does."""
        pair = left.astype(np.int64) << 20 | np.maximum(right, 0)
        found = np.full(pair.shape, NO_MERGE, np.int32)
        for level, (keys, ranks) in enumerate(zip(self.keys, self.ranks)):
            slot = self._slot(pair, level)
            np.copyto(found, ranks[slot], where=keys[slot] == pair)
        for key, rank in self.others.items():
            found[pair == key] = rank
        found[(left < 0) | (right < 0)] = NO_MERGE
        return found

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and the number of ids of each word.

        Words must be pre-tokens, of at least one byte each.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        table = np.full((len(words), min(int(sizes.max(initial=0)), LONGEST)), -1, np.int32)
        order = np.argsort(sizes, kind="stable")
        cuts = np.flatnonzero(np.diff(sizes[order])) + 1
        long_words = {}
        for rows in np.split(order, cuts) if len(words) else []:
            size = int(sizes[rows[0]])
            if size > LONGEST:
                for row in rows.tolist():
                    long_words[row] = self._encode_long(words[row])
                    counts[row] = len(long_words[row])
                continue
            raw = np.frombuffer(b"".join(words[r] for r in rows.tolist()), np.uint8).reshape(-1, size)
            ids = self.inner[raw]
            ids[:, -1] = self.last[raw[:, -1]]
            for done, final in self._merge(rows, ids):
                table[done, :final.shape[1]] = final
                counts[done] = final.shape[1]
        if not long_words:
            return table[table >= 0], counts
        parts = [long_words[r] if r in long_words else table[r, :n] for r, n in enumerate(counts.tolist())]
        return np.concatenate(parts), counts

    def _merge(self, rows: np.ndarray, ids: np.ndarray):
        """Merge the best pair of every row, again and again; yields rows with nothing left."""
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1:
            best = ranks.argmin(1)
            at = np.arange(len(ids))
            rank = ranks[at, best]
            going = rank != NO_MERGE
            if not going.all():
                yield rows[~going], ids[~going]
                rows, ids, ranks, best, rank = rows[going], ids[going], ranks[going], best[going], rank[going]
                at = at[:len(rows)]
            if not len(rows):
                return
            width = ids.shape[1]
            ids[at, best] = self.made[rank]
            keep = np.ones(ids.shape, bool)
            keep[at, best + 1] = False
            ids = ids[keep].reshape(len(rows), width - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), width - 2)
            if width > 2:
                for side in (-1, 0):
                    pair = best + side
                    some = (pair >= 0) & (pair < width - 2)
                    row, pair = at[some], pair[some]
                    ranks[row, pair] = self.rank(ids[row, pair], ids[row, pair + 1])
        yield rows, ids

    def _encode_long(self, word: bytes) -> np.ndarray:
        """Long words go through the tokenizer's own model, whose time grows evenly."""
        symbols = byte_symbols()
        tokens = self.tokenizer.model.tokenize("".join(symbols[b] for b in word))
        return np.array([t.id for t in tokens], np.int32)


@cache
def load_merges(path: str) -> PairMerges:
    """The merge table of a file, read once per process."""
    return PairMerges(path)


class WordTable:
    """The token ids of every word seen so far, looked up by the word's hash.

    ``pattern`` is the tokenizer's rule for cutting a text into pre-tokens. The memory for
    known words is bounded: past ``limit`` words the table starts anew.
    """

    def __init__(self, merges: PairMerges, pattern: str, limit: int = 1_200_000, bits: int = 17):
        self.merges, self.limit, self.bits = merges, limit, bits
        self.split = regex.compile(pattern + r"|\n").findall
        self._clear()

    def _clear(self) -> None:
        self.index = HashIndex(self.bits)
        self.counts, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.ids: list[np.ndarray] | np.ndarray = np.zeros(0, np.int32)

    def numbers(self, hashes: np.ndarray, words) -> np.ndarray:
        """The table's number of each word; ``words(positions)`` gives the text of new ones."""
        if self.index.size > self.limit:
            self._clear()
        found = self.index.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            ids, counts = self.learn(words(missing[first]))
            self.index.add(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts.astype(np.int32)])
            self.ids = np.concatenate([self.ids, ids])
            found[missing] = self.index.find(hashes[missing])
        return found

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the number of ids of each word. Words
        hold no white space, but may begin with one space."""
        place: dict[str, int] = {}
        tokens = np.array([place.setdefault(t, len(place)) for t in self.split("\n".join(words))], np.int64)
        line = place.pop("\n", -1)
        ids, counts = self.merges.encode([t.encode() for t in place])
        if line >= 0:
            counts = np.insert(counts, line, 0)
        per_token = counts[tokens]
        starts = np.cumsum(counts) - counts
        word = np.cumsum(tokens == line)
        return ids[ragged(starts[tokens], per_token)], np.bincount(
            word, weights=per_token, minlength=len(words)).astype(np.int64)
