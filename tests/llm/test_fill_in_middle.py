"""Texts for filling gaps, against a plain version over characters."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from spokehouse.llm.fill_in_middle import RankIndex, fill_in_middle, original_text
from tests.llm.conftest import DOCUMENTS, ODD_TEXTS, documents, with_clashes


def plain_form(doc_id: int, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * n:8 * n + 8], 16) for n in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_match_a_plain_version(spark):
    draw = random.Random(3)
    mixed = ["".join(draw.choice("ab é ł€漢\U0001f6b2\n<>") for _ in range(draw.randrange(400))) for _ in range(150)]
    texts = [*ODD_TEXTS, "has a <S> mark", "<P", "ends in <", "S>M>", *mixed, "é" * 300_000 + "x" * 300_000 + "\U0001f6b2" * 90_000]
    found = fill_in_middle(with_clashes(documents(spark, texts)))
    rows = found.withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {n: plain_form(n, t) for n, t in enumerate(texts, 1)}
    assert {r["doc_id"]: r["restored"] for r in rows} == {n: t or "" for n, t in enumerate(texts, 1)}
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(n, "the same words", None, None, None) for n in (7, 7, None)], DOCUMENTS)
    rows = fill_in_middle(docs).collect()
    assert len(rows) == 3 and len({r["output"] for r in rows if r["doc_id"] == 7}) == 1
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_index_places_every_character():
    draw = random.Random(5)
    text = "".join(draw.choice("aé漢\U0001f6b2") * draw.randrange(1, 60) for _ in range(20_000))
    index = RankIndex(np.frombuffer(text.encode(), np.uint8))
    expected = np.concatenate([[0], np.cumsum([len(c.encode()) for c in text])])
    assert np.array_equal(index.places(np.arange(len(text) + 1)), expected)
    assert len(index.starts) < len(text) / 50
