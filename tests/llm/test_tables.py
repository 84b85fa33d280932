"""Vector search, packing, token counts and shards, against plain computations."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.bpe import WordTable
from spokehouse.llm.jobs import document_shards
from spokehouse.llm.packing import OpenBins, pack_documents, piece_places
from spokehouse.llm.sharding import longest_first, shard_documents
from spokehouse.llm.textops import HashIndex
from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.vector_search import top_matches
from tests.llm.conftest import DOCUMENTS, ODD_TEXTS, documents, prose, with_clashes

VECTORS = "vec_id long, embedding array<float>, score string"


def plain_matches(rows: list[tuple], k: int) -> list[tuple]:
    """All scores of all pairs, sorted."""
    sound = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, _ in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, wanted in sound:
        if query % 10 == 0:
            scores = sorted((-int(wanted @ v), i) for i, v in sound if i != query and len(v) == len(wanted))
            found += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_top_matches_are_exact(spark):
    draw = random.Random(3)
    rows = [(n, [draw.gauss(0, 0.4) for _ in range(12)], "clash") for n in range(700)]
    rows += [(1000 + n, rows[10][1], None) for n in range(200)]  # one vector in many rows
    rows += [(2000, None, None), (2010, [], None), (2020, [0.1, None] * 6, None), (2030, [float("nan")] * 12, None),
             (2040, [float("inf")] * 12, None), (2050, [0.5, -0.5], None), (2060, [0.25, 0.1], None), (None, rows[0][1], None)]
    found = top_matches(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == plain_matches(rows, 5)


def test_scores_beyond_64_bits_count_as_the_last_64_bit_number(spark):
    rows = [(n, [n / 50, 1 - n / 50], None) for n in range(1, 40)] + [(50, [1e20, 0.5], None), (60, [-1e20, 0.5], None),
                                                                     (70, [3e12, 0.0], None)]
    found = top_matches(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).collect()
    most = 2 ** 63 - 1
    scores = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    assert [scores[50, rank] for rank in range(1, 6)] == [(n, most) for n in range(1, 6)]
    assert scores[10, 1] == (50, most)
    assert scores[10, 2] == (70, 51 * int(np.float32(3e12)) * 256)
    assert scores[60, 1] == (1, -2 ** 63)  # all products are as small as can be


@pytest.mark.parametrize("rows", [[], [(10, [0.5, 0.5], None)], [(1, [0.5, 0.5], None), (3, [0.5, 0.1], None)]])
def test_top_matches_without_partners_or_queries(spark, rows):
    assert top_matches(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_open_bins_choose_the_tightest_and_close_the_fullest():
    bins = OpenBins(10, 2)
    assert bins.add("a", 6) is None and bins.add("b", 7) is None
    assert bins.add("c", 3) is None  # fits b exactly
    assert bins.add("d", 5) == [("b", 0), ("c", 7)]
    assert [[name for name, _ in items] for items, _ in bins.rest()] == [["a"], ["d"]]


def test_packed_sequences_hold_every_token_once(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = [*ODD_TEXTS, *[" ".join(prose(n, 20 * n)) for n in range(60)], " ".join(prose(1, 9000))]
    plain = Tokenizer.from_file(path)
    ids = {n: plain.encode(t or "", add_special_tokens=False).ids + [1] for n, t in enumerate(texts, 1)}
    packed = pack_documents(with_clashes(documents(spark, texts)), path).cache()
    for row in packed.collect():
        for piece in row["pieces"]:
            own = row["tokens"][piece["offset"]:piece["offset"] + piece["length"]]
            assert own == ids[piece["doc_id"]][piece["start"]:piece["start"] + piece["length"]]
        assert sum(piece["length"] for piece in row["pieces"]) == len(row["tokens"]) <= 4096
    placed = piece_places(packed).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in placed:
        cut = ids[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert row["length"] == len(cut) and row["ids_crc32"] == zlib.crc32(np.array(cut, "<u4").tobytes())
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
    for doc_id, own in ids.items():
        assert [s for _, s, _ in sorted(pieces[doc_id])] == list(range(0, len(own), 4096))
        assert sum(n for _, _, n in pieces[doc_id]) == len(own)
    for parts in sequences.values():
        ends = [0, *(at + n for at, n in sorted(parts))]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 4096 + 1


def random_text(seed: int) -> str:
    """Made-up characters of many scripts, with much white space."""
    draw = random.Random(seed)
    alphabet = "aAbZ'sté 12\n\t  .,!-_ßñÅщ漢字🚲 ́​ \x1c\x85"
    return "".join(draw.choices(alphabet, k=draw.randint(1, 80)))


def test_token_counts_match_the_tokenizer(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = [*ODD_TEXTS, *map(random_text, range(400)), *[" ".join(prose(n, 40 * n)) for n in range(20)]]
    plain = Tokenizer.from_file(path)
    found = {r["doc_id"]: r for r in count_tokens(with_clashes(documents(spark, texts)), path).collect()}
    for doc_id, text in enumerate(texts, 1):
        tokens = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id][1:] == (len((text or "").encode()), tokens, tokens > 1024), repr(text)


def test_shards_are_even_and_keep_equal_texts_together(spark, tmp_path):
    texts = [*ODD_TEXTS, *[" ".join(prose(n % 500, 1 + n % 90)) for n in range(900)], *["same text"] * 700]
    with_clashes(documents(spark, texts)).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_shards(spark, str(tmp_path)).collect()
    shards, loads, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"] - 1] or ""
        assert (row["size"], row["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        shards[text].add(row["shard"])
        loads[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert all(len(s) == 1 for s in shards.values()) and set(loads) == set(range(8))
    assert max(loads.values()) - min(loads.values()) <= 0.01 * max(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_whole_rows(spark):
    rows = [(n % 7 or None, f"text {n % 11}" if n % 5 else None, "en", f"source {n}", n) for n in range(200)]
    found = shard_documents(spark.createDataFrame(rows, DOCUMENTS).withColumn("_row", F.lit("clash")), 3)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "_row", "shard", "slot"]
    kept = found.collect()
    assert sorted((tuple(r)[:5] for r in kept), key=lambda r: r[4]) == rows
    assert len({(r["shard"], r["slot"]) for r in kept}) == len(rows)


def test_longest_first_matches_one_by_one():
    draw = random.Random(1)
    classes = [(size, draw.randint(1, 40), float(size)) for size in draw.sample(range(1, 500), 60)]
    loads = [0.0] * 8
    for size, count, _ in sorted(classes, reverse=True):
        for _ in range(count):
            loads[loads.index(min(loads))] += size
    dealt = longest_first(classes, 8)
    assert all(sum(dealt[name]) == count for name, count, _ in classes)
    spread = [sum(dealt[size][shard] * size for size, _, _ in classes) for shard in range(8)]
    assert max(spread) <= max(loads) + 1


def test_empty_tables(spark, tokenizers):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert shard_documents(docs).count() == 0
    assert pack_documents(docs, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
    assert count_tokens(docs, os.path.join(tokenizers, "byte_bpe_50k.json")).count() == 0


def test_hash_index_grows():
    index, keys = HashIndex(4), np.random.default_rng(1).integers(1, 2**63, 5000, dtype=np.uint64)
    for part in np.split(np.unique(keys), [3, 700, 701]):
        index.add(part)
    assert (index.find(np.unique(keys)) == np.arange(len(np.unique(keys)))).all()
    assert (index.find(np.unique(keys) + np.uint64(1)) == -1).all()


def test_word_table_starts_small():
    index = WordTable(None, r"\S+").index
    assert index.keys.nbytes + index.numbers.nbytes < 4 << 20
