"""Quality scores from compression: a text resembles the labelled texts whose dictionary
shortens it most."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.textops import id_bucket
from spokehouse.session import written

FIT_TEXTS = 3000
FIT_BYTES = 50_000
DICTIONARY_BYTES = 64 << 10
SCORES = "doc_id long, held_out boolean, score double, predicted int"


@dataclass(frozen=True)
class QualityModel:
    """A zstandard dictionary for each label, and the weights that turn sizes into a score."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = zstandard.ZstdCompressor(level=3)
        return [plain] + [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d))
                          if d else plain for d in (self.good, self.bad)]


def size_features(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, ...]:
    """The normalised difference of the compressed sizes under the two dictionaries, and how
    far the text shrinks at all, which tells texts that only repeat themselves."""
    alone, good, bad = (len(c.compress(text)) for c in compressors)
    shrunk = alone / (len(text) + 20)
    return 1.0, 10 * (bad - good) / max(good, bad), shrunk, shrunk * shrunk


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method with a slight pull to zero."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - 1e-2 * weights
        bend = (features * (chance * (1 - chance))[:, None]).T @ features + 1e-2 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def sample_texts(docs: DataFrame, labels: DataFrame, per_label: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """The texts to fit on as (quality, text), and how many labelled texts there are of either label.

    The sample is chosen by ids and hashes; only the chosen texts are fetched. It holds no text twice.
    """
    known = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    keys = docs.where(F.octet_length("text") <= longest).select("doc_id", F.xxhash64("text").alias("key"))
    labelled = keys.join(known, "doc_id")
    order = Window.partitionBy("quality").orderBy("key")
    chosen = labelled.groupBy("quality", "key").agg(F.min("doc_id").alias("doc_id")).withColumn(
        "n", F.row_number().over(order)).where(F.col("n") <= per_label).drop("n")
    chosen = written(chosen, "quality")  # at most 2 * per_label rows
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).join(F.broadcast(chosen), ["doc_id", "key"])
    return written(texts.dropDuplicates(["quality", "key"]).select("quality", "key", "text"), "quality"), labelled.groupBy(
        "quality").count()


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_label: int = FIT_TEXTS,
                longest: int = FIT_BYTES) -> QualityModel:
    """Fit dictionaries and weights on a bounded sample of ``docs`` with a ``quality`` in ``labels``.

    The sample holds, for each label, the ``texts_per_label`` texts with the smallest hashes, among texts
    of at most ``longest`` bytes. Half of it builds the dictionaries and the other half, which they have
    not seen, sets the weights. With one label or none, every text gets the share of good labels, 0.5
    if there are none. Rows without a text or a label of 0 or 1 are not used.
    """
    sample, counts = sample_texts(docs, labels, texts_per_label, longest)
    rows = sorted(sample.collect(), key=lambda row: row["key"])
    sides = [[row["text"].encode() for row in rows if row["quality"] == label] for label in (0, 1)]
    share = dict(counts.collect())
    good_share = (share.get(1, 0) + 0.5) / (sum(share.values()) + 1)
    if min(map(len, sides)) < 20:
        return QualityModel(b"", b"", (float(np.log(good_share / (1 - good_share))), 0.0, 0.0, 0.0))
    bad, good = (zstandard.train_dictionary(DICTIONARY_BYTES, side[::2]).as_bytes() for side in sides)
    compressors = QualityModel(good, bad, ()).compressors()
    rest = [side[1::2] for side in sides]
    features = np.array([size_features(t, compressors) for side in rest for t in side])
    labels = np.repeat([0.0, 1.0], [len(side) for side in rest])
    weights = fit_logistic(features, labels)
    # The sample has as many texts of either label; the scores are to follow the true shares.
    weights[0] += np.log(good_share / (1 - good_share)) - np.log(len(rest[1]) / len(rest[0]))
    return QualityModel(good, bad, tuple(map(float, weights)))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row with these ids and marks.

    Whole texts are compressed; a NULL text counts as empty and is scored like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, weights = model.compressors(), np.array(model.weights)
        for batch in batches:
            sizes = np.array([size_features((t.as_py() or "").encode(), compressors) for t in batch["text"]])
            scores = 1 / (1 + np.exp(-np.clip(sizes.reshape(-1, len(weights)) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["held_out"], pa.array(scores),
                 pa.array(scores >= threshold).cast(pa.int32())], names=["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, SCORES)


def held_out_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Score every document with a model that has seen no label of the held-out fold. Rows that share
    an id are scored one by one; other columns are not used."""
    held = F.coalesce(id_bucket(F.col("doc_id"), folds) == held_out, F.lit(False))
    marked = docs.select("doc_id", "text", held.alias("held_out"))
    return score_quality(marked, fit_quality(marked.where("NOT held_out"), labels))
