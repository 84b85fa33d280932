"""Personal data, against plain patterns, and the terms that reveal it. All numbers, addresses and names are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from spokehouse.llm.disclosure import KINDS, find_personal_data, running_totals, sanitised
from tests.llm.conftest import DOCUMENTS, ODD_TEXTS, documents, prose, with_clashes

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sound(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if at % 2 else d for at, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    return [(kind, m.start(), m.end()) for kind in KINDS for m in re.finditer(PLAIN[kind], text or "") if sound(kind, m[0])]


def test_spans_match_plain_patterns(spark):
    draw = random.Random(2)
    pieces = ["a", "b.c", "@", "@x.de", ".", "_", "-", " ", "+", "+1 ", "(", ")", "12", "255.", "1.2.3.4", "4111 1111 1111 1111",
              "5500-0000-0000-0004", "4465758382889437", "+1 (555) 010-9999", "me@mail.example.com", "é", "\U0001f6b2", "\n", "0", "7"]
    mixed = ["".join(draw.choice(pieces) for _ in range(draw.randrange(1, 40))) for _ in range(1500)]
    texts = [*ODD_TEXTS, *mixed, "me@mail.example.com " * 3000, "000.0001.0255.9", "256.1.1.1", "a@b.c_d@e.f", "a@b.c@d.e.f"]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(with_clashes(documents(spark, texts))).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts, 1):
        assert [tuple(s) for s in found[doc_id] if s["kind"] != "term"] == plain_spans(text), text[:300]


def test_very_long_runs(spark):
    """Texts on which the plain patterns take time that grows with the square of the length."""
    texts = ["1" * 100_000, "a" * 100_000, "1 " * 30_000, "+1 " + "(" * 50_000, "a" * 100_000 + "@mail.example.com", "1." * 50_000]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_personal_data(documents(spark, texts)).collect()}
    assert found == {1: [], 2: [], 3: [], 4: [], 5: [("email", 0, 100_017)], 6: [("ip", at, at + 7) for at in range(0, 100_000, 8)]}


def test_terms_that_reveal_a_number_are_found_and_replaced(spark):
    def text(seed: int, middle: str) -> str:
        return " ".join(prose(seed, 40)) + f" {middle} " + " ".join(prose(seed + 50, 40))

    texts = [text(n, "please call Quillfeather on +1 (555) 010-7788 today") for n in range(5)]
    texts += [text(n, "please call us today") for n in range(10, 30)]
    texts += [text(40, "please call Oddname on +1 (555) 010-1234 today")] * 6  # one text: no evidence
    docs = documents(spark, [*texts, None])
    found = find_personal_data(docs)
    rows = {r["doc_id"]: r["spans"] for r in found.collect()}
    hidden = {n: [texts[n - 1][s["start"]:s["end"]] for s in spans if s["kind"] == "term"] for n, spans in rows.items() if n <= len(texts)}
    assert {n for n, words in hidden.items() if words} == {1, 2, 3, 4, 5}
    assert all("Quillfeather" in hidden[n] and not {"please", "call", "today"} & {*hidden[n]} for n in range(1, 6))
    clean = {r["doc_id"]: r["text"] for r in sanitised(docs, found).collect()}
    assert "Quillfeather" not in clean[1] and "<NAME>" in clean[1] and "<PHONE> today" in clean[1]
    assert clean[10] == texts[9] and clean[len(texts) + 1] is None and len(clean) == len(texts) + 1
    assert "Oddname" in clean[30] and "<PHONE>" in clean[30]


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(n, t, None, None, None) for n, t in
                                  [(1, "a@b.example"), (1, "a@b.example"), (1, "none"), (None, "x 10.0.0.1")]], DOCUMENTS)
    found = find_personal_data(docs).select("doc_id", F.size("spans").alias("n")).collect()
    assert sorted((r["doc_id"] or 0, r["n"]) for r in found) == [(0, 1), (1, 0), (1, 1), (1, 1)]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_running_totals(spark):
    sizes = [0, 1, 2, 127, 128, 129, 300, 20_000]
    rows = spark.createDataFrame([([(7 * at) % 11 for at in range(n)],) for n in sizes], "v array<int>")
    for values, totals in rows.select("v", running_totals(F.col("v"))).collect():
        assert totals == [sum(values[:at]) for at in range(len(values))] if len(values) < 400 else totals[-1] == sum(values[:-1])
