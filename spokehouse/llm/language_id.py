"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, best first. A document is
given the language whose profile disagrees least with the document's own ranking: the
out-of-place distance adds up how far each n-gram stands from its rank in the profile.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.textops import id_bucket, slices

PROFILE_SIZE = 300
UNKNOWN = "und"
_CODES = 1021
PREDICTIONS = "doc_id long, held_out boolean, lang_pred string, score double"


@cache
def _letter_codes() -> np.ndarray:
    """A 10-bit code for each letter's code point, 0 for all other characters. Latin, Greek and
    basic Cyrillic letters have codes of their own; others share them."""
    codes = np.zeros(0x110000, np.uint32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    codes[letters] = letters % _CODES + 1
    return codes


def grams(text: str) -> np.ndarray:
    """All n-grams of one to three letters within words, where a blank marks a word's ends;
    each is a 32-bit number that holds its letters' codes and its length."""
    codes = _letter_codes()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[np.uint32(0)], codes, [np.uint32(0)]])
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    pairs = codes[:-1] << np.uint32(10) | codes[1:]
    pairs_in = (codes[:-1] > 0) | (codes[1:] > 0)
    triples = pairs[:-1] << np.uint32(10) | codes[2:]
    return np.concatenate([codes[codes > 0], pairs[pairs_in] | np.uint32(1 << 30),
                           triples[codes[1:-1] > 0] | np.uint32(2 << 30)])


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and how often each occurs."""
    values = np.sort(values)
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    return values[edges[:-1]] if len(values) else values, np.diff(edges)[:len(values)]


def ranking(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties go to the smaller number."""
    if len(values) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.lexsort((values, -counts))][:PROFILE_SIZE]


def learn_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """The profile of each language in the ``lang`` column, from the whole texts of all rows.
    Rows without text or language take no part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                by_lang: dict[str, list[str]] = {}
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                    by_lang.setdefault(lang, []).append(text)
                for lang, texts in by_lang.items():
                    found = counted(grams("\n".join(texts)))
                    if lang in sums:
                        keys, back = np.unique(np.concatenate([sums[lang][0], found[0]]), return_inverse=True)
                        found = keys, np.bincount(back, np.concatenate([sums[lang][1], found[1]])).astype(np.int64)
                    sums[lang] = found
        for lang, (keys, counts) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()),
                                              pa.array(keys, pa.int64()), pa.array(counts, pa.int64())],
                                             names=["lang", "gram", "n"])

    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
              .mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PROFILE_SIZE).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def nearest_profile(profiles: dict[str, list[int]]):
    """A function that gives a text's language and score by out-of-place distance."""
    langs = sorted(profiles)
    keys = np.unique(np.array([g for p in profiles.values() for g in p], np.uint32))
    ranks = np.full((len(keys) + 1, len(langs)), -1, np.int64)
    for column, lang in enumerate(langs):
        ranks[np.searchsorted(keys, np.array(profiles[lang], np.uint32)), column] = np.arange(len(profiles[lang]))

    def predict(text: str | None) -> tuple[str, float]:
        own = ranking(*counted(grams(text or "")))
        if not len(own) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(keys, own)
        at[(at == len(keys)) | (keys[np.minimum(at, len(keys) - 1)] != own)] = len(keys)
        there = ranks[at]
        apart = np.where(there < 0, PROFILE_SIZE, np.abs(there - np.arange(len(own))[:, None])).sum(0)
        near = len(own) * PROFILE_SIZE - apart
        best = int(near.argmax())
        return langs[best], float(near[best] / max(near.sum(), 1))

    return predict


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row, from its whole text.

    A text that is NULL or has no letters gets ``und`` and score 0, and so does every text if
    there are no profiles. The score is the share of the best language in the agreement with
    all languages. Other columns stay as they are; columns of these two names are replaced.
    """
    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        nearest = nearest_profile(profiles)
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "lang_score"])

    found = docs.drop("lang_pred", "lang_score").withColumn("_found", predict("text"))
    return found.select("*", "_found.lang_pred", "_found.lang_score").drop("_found")


def held_out_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predict the language of every document from profiles learned on all folds but one.
    Rows of that fold are marked, so that accuracy can be measured on them."""
    held = F.coalesce(id_bucket(F.col("doc_id"), folds) == held_out, F.lit(False))
    profiles = learn_profiles(docs.where(~held))
    found = identify_languages(docs.select("doc_id", "text", held.alias("held_out")), profiles)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
