"""Ranked search, against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from spokehouse.llm import ranked_search
from spokehouse.llm.ranked_search import rank_documents
from tests.llm.conftest import DOCUMENTS, ODD_TEXTS, documents, with_clashes

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> Counter:
    return Counter(re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def scored_one_by_one(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> set[tuple]:
    counted = {i: terms(t) for i, t in texts.items()}
    found, words = sum(map(bool, counted.values())), sum(sum(c.values()) for c in counted.values())
    held = Counter(term for c in counted.values() for term in c)
    results = set()
    for item, text in items.items():
        scores = []
        for doc, count in counted.items():
            m = 100 - 50 + 50 * sum(count.values()) * found // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * found + 2) / (2 * held[t] + 1)))
                        * (1000000000 * count[t] // (1000 * count[t] + 20 * m)) for t in terms(text) if count[t])
            if score > 0:
                scores.append((-score, doc))
        results |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return results


@pytest.mark.parametrize("grid", [1 << 13, 64])
def test_ranks_match_scoring_all_documents(spark, monkeypatch, grid):
    monkeypatch.setattr(ranked_search, "GRID_DOCUMENTS", grid)
    monkeypatch.setattr(ranked_search, "RANGES_AT_ONCE", 8)
    draw = random.Random(1)
    vocabulary = [f"w{n}" for n in range(300)] + ["été", "漢字", "Mixed"]

    def text(longest: int) -> str:
        return " ".join(vocabulary[int(len(vocabulary) * draw.random() ** 3)] for _ in range(draw.randrange(longest)))

    texts = [*ODD_TEXTS, *[text(80) for _ in range(500)], *["w1 w2 w250 w251"] * 200, "w3 " * 70_000]
    items = [text(60) for _ in range(20)] + [None, "", "w250, W251!", "nobody has this", "one-Été", "Mixed mixed"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = rank_documents(with_clashes(documents(spark, texts)).repartition(3), benchmark, 20).collect()
    assert {tuple(r) for r in found} == scored_one_by_one(dict(enumerate(texts, 1)), dict(enumerate(items)), 20)


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(n, t, None, None, None) for n, t in
                                  [(None, "red bike"), (3, "red bike"), (3, "red bike"), (4, "blue car"), (5, "green")]], DOCUMENTS)
    items = spark.createDataFrame([(1, "red"), (1, "blue"), (None, "green")], "item_id long, text string")
    assert [(r["rank"], r["doc_id"]) for r in rank_documents(docs, items).orderBy("rank").collect()] == [(1, 4), (2, 3), (3, 3)]


def test_empty_tables(spark):
    docs, items = documents(spark, ["a bike"]), spark.createDataFrame([(1, "bike")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
