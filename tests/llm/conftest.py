"""Made-up texts for the corpus operators. None of them comes from a real document."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Texts that text code tends to trip over, made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "one", "two words", "Four words are here", "a a a a a a a a a a a a a a", "…—…", "12345 67890",
    "Zażółć gęślą jaźń ΑΣ ΣΑΣ straße İstanbul", "no break   wide　spaces ", "<|endoftext|> in a text", "\U0001f6b2\U0001f6b2 bike",
    "x" * 5000, "tabs\tand\x0bfeeds\x0c and\r\nlines  ", "é composed ẛ̣", "don't we'll I'M they'VE",
]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """The folder of vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]


def prose(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    """Random words; two seeds share words but hardly any sequence."""
    draw = random.Random(seed)
    return ["".join(chr(97 + (n * k) % 26) for k in (1, 3, 5, 7)) + str(n) for n in
            (draw.randrange(vocabulary) for _ in range(words))]


def changed(words: list[str], every: int) -> list[str]:
    """The same words with every ``every``-th one replaced."""
    return [f"new{at}" if at % every == every - 1 else word for at, word in enumerate(words)]


def documents(spark, texts: list[str | None], first: int = 1):
    """A documents table with one row per text."""
    rows = [(first + at, text, None, "made up", None if text is None else len(text)) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def with_clashes(docs):
    """The table with more columns, named like those that operators add or use inside."""
    from pyspark.sql import functions as F

    names = ["score", "held_out", "component_id", "key", "doc", "hub", "words", "item_id", "_doc", "_root", "shard",
             "slot", "size", "piece", "length", "lang_pred", "source_id", "_gone", "_spans", "chunk", "tokens"]
    return docs.select("*", *[F.lit("clash").alias(name) for name in names])
