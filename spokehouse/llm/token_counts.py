"""Token counts of documents under a byte-level BPE vocabulary, without encoding them.

Most pre-tokens of a text are vocabulary strings that encode alone as one token. Which
strings do is proved once from the vocabulary; such pre-tokens are counted directly, and
merges run only for the other distinct pre-tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from spokehouse.llm.bpe import byte_symbols, load_merges
from spokehouse.llm.textops import HashIndex, hash_words, mix, slices, text_bytes

# White space that is no word separator in ``textops``.
WIDE_SPACES = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# How byte-level tokenizers split a text before they merge.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_LIMIT = 1_000_000
COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


@cache
def whole_tokens(tokenizer_path: str) -> frozenset[str]:
    """The vocabulary strings that encode alone as exactly one token."""
    merges = load_merges(tokenizer_path)
    code = {s: b for b, s in enumerate(byte_symbols())}
    strings = [bytes(code[c] for c in token) for token in merges.vocab if all(c in code for c in token)]
    _, counts = merges.encode(strings)
    found = set()
    for string, count in zip(strings, counts.tolist()):
        if count == 1:
            try:
                found.add(string.decode())
            except UnicodeDecodeError:
                pass  # part of a character, which no pre-token is
    return frozenset(found)


@cache
def token_counter(tokenizer_path: str) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives the number of tokens of each text of a column.

    A word's pre-tokens depend on nothing but the word and whether one space precedes it, so
    the count of each such word is kept, by hash, up to a fixed number of words. Texts with
    white space outside ASCII or with the tokenizer's special strings are encoded in full.
    """
    merges, split = load_merges(tokenizer_path), regex.compile(PRE_TOKENS + r"|\n").findall
    whole = whole_tokens(tokenizer_path)
    unusual = "|".join([WIDE_SPACES, *map(regex.escape, merges.special)])
    known = {"index": HashIndex(22), "counts": np.zeros(0, np.int32)}

    def count_words(words: list[str]) -> np.ndarray:
        tokens = split("\n".join(words))
        sizes = {t: 1 for t in set(tokens) if t in whole}
        sizes["\n"] = 0
        rest = [t for t in set(tokens) if t not in sizes]
        sizes.update(zip(rest, merges.encode([t.encode() for t in rest])[1].tolist()))
        word = np.cumsum([t == "\n" for t in tokens])
        return np.bincount(word, weights=[sizes[t] for t in tokens], minlength=len(words)).astype(np.int32)

    def look_up(keys: np.ndarray, words: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        if known["index"].size > KNOWN_LIMIT:
            known.update(index=HashIndex(22), counts=np.zeros(0, np.int32))
        numbers = known["index"].find(keys)
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            new, first = np.unique(keys[missing], return_index=True)
            known["index"].add(new)
            known["counts"] = np.concatenate([known["counts"], count_words(words(missing[first]))])
            numbers[missing] = known["index"].find(keys[missing])
        return known["counts"][numbers]

    def count(texts: pa.Array) -> np.ndarray:
        odd = pc.fill_null(pc.match_substring_regex(texts, unusual), False)
        plain = pc.if_else(odd, "", texts)
        hashes, bounds, starts, ends = hash_words(plain, fold_case=False)
        data, offsets = text_bytes(plain)
        raw = data.tobytes()
        # The white space before each word and at the end of each text.
        words_in = np.diff(bounds)
        before = np.concatenate([[0], ends[:-1]])[:len(starts)]
        before[bounds[:-1][words_in > 0]] = offsets[:-1][words_in > 0]
        spaced = (starts > before) & (data[starts - 1] == 32)
        keys = np.where(spaced, mix(hashes + np.uint64(1)), hashes)
        counts = look_up(keys, lambda at: [
            (" " if s else "") + raw[a:b].decode()
            for s, a, b in zip(spaced[at].tolist(), starts[at].tolist(), ends[at].tolist())]).astype(np.int64)
        # One separator belongs to the word or is a token; what precedes it is a pre-token.
        counts += (starts > before) & ~spaced
        wide = np.flatnonzero(starts - before > 1)
        for at in wide.tolist():
            counts[at] += count_words_in_gap(raw[before[at]:starts[at] - 1].decode())
        found = np.diff(np.concatenate([[0], np.cumsum(counts)])[bounds])
        tail = np.where(words_in > 0, np.concatenate([[0], ends])[bounds[1:]], offsets[:-1])
        for row in np.flatnonzero(offsets[1:] > tail).tolist():
            found[row] += count_words_in_gap(raw[tail[row]:offsets[row + 1]].decode())
        for row in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
            found[row] = len(merges.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids)
        return found

    @lru_cache(10_000)
    def count_words_in_gap(gap: str) -> int:
        return len(merges.encode([gap.encode()])[0])

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per row of ``docs``; a NULL text counts as empty, with 0 bytes and 0 tokens. The
    tokenizer's special strings count as one token each where they occur in a text. Other
    columns are not used.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = count(part["text"])
                _, offsets = text_bytes(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(offsets[1:] - offsets[:-1], pa.int64()),
                     pa.array(tokens, pa.int64()), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, COUNTS)
