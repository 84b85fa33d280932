"""Benchmark decontamination by spaced-seed hashing, in DataFrame functions only.

A spaced seed is a mask over consecutive words that ignores some of them. Two passages that
differ in a few words still share the hash of a masked window. Hashes of all benchmark windows
are joined with those of all document windows, and the passages around each hit are compared
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.session import new_run_folder

# 1: the word counts, 0: it is ignored. Together they find 14 words with any 2 replaced.
MASKS = ("1101011", "110010011")
FILTER_BITS = 14
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_hashes(text: Column) -> Column:
    """A hash of every lower-cased word; words are separated by space and 0x09 to 0x0D."""
    words = F.split(F.regexp_replace(F.lower(text), "^" + WHITE_SPACE, ""), WHITE_SPACE)
    return F.transform(words, lambda w: F.xxhash64(w))


def masked_hash(words: Column, at: Column, mask: str) -> Column:
    """Hash of the words that a mask keeps in the window that begins at a position."""
    kept = [F.get(words, at + offset) for offset, bit in enumerate(mask) if bit == "1"]
    return F.xxhash64(F.lit(mask), *kept)


def windows(words: Column, mask: str) -> Column:
    """The positions at which a window of the mask's length begins."""
    last = F.size(words) - len(mask)
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def filter_place(key: Column) -> tuple[Column, Column]:
    """The word and the bit of the filter that stand for a key: its upper and its lower bits."""
    return F.shiftrightunsigned(key, 64 - FILTER_BITS).cast("int"), key.bitwiseAND(F.lit(63)).cast("int")


def seed_filter(keys: DataFrame) -> Column:
    """A Bloom filter with one hash, as a constant array of at most 2^``FILTER_BITS`` 64-bit words.

    It has a fixed size, so it travels with the plan; with a very large benchmark it lets more
    windows through to the join, which decides in any case.
    """
    word, bit = filter_place(F.col("key"))
    bits = keys.select(word.alias("w"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("b"))
    held = dict(bits.groupBy("w").agg(F.bit_or("b")).collect())
    return F.split(F.lit(",".join(str(held.get(w, 0)) for w in range(1 << FILTER_BITS))), ",").cast("array<bigint>")


def may_hold(bits: Column, key: Column) -> Column:
    """Whether the filter may hold a key."""
    word, bit = filter_place(key)
    return F.getbit(F.get(bits, word), bit) == 1


def overlap_score(flags: Column) -> Column:
    """The best stretch of a comparison: matches less mismatches."""
    step = F.aggregate(
        flags, F.struct(F.lit(0).alias("run"), F.lit(0).alias("best")),
        lambda s, same: F.struct(
            F.greatest(s["run"] + F.when(same, 1).otherwise(-1), F.lit(0)).alias("run"),
            F.greatest(s["best"], s["run"] + F.when(same, 1).otherwise(-1)).alias("best")),
        lambda s: s["best"])
    return step


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: int = 10) -> DataFrame:
    """Documents that hold benchmark passages, one row per document and item.

    Returns doc_id, item_id, doc_word (where the item would begin in the document), item_words
    and same_words. A passage counts if its matching words exceed the others by ``min_score``, or
    by 7 in 10 words of a shorter item. Items and texts that are NULL or shorter than the shorter
    mask are never reported. Repeated ids are compared row by row and reported once. Other
    columns are not used.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "leaks")
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item"))
    seeds = None
    for mask in MASKS:
        at = items.select("item_id", "item", F.explode(windows(F.col("item"), mask)).alias("item_at"))
        found = at.select("item_id", "item_at", masked_hash(F.col("item"), F.col("item_at"), mask).alias("key"))
        seeds = found if seeds is None else seeds.unionByName(found)
    seeds.write.parquet(f"{folder}/seeds")
    seeds = spark.read.parquet(f"{folder}/seeds")
    bits = seed_filter(seeds)

    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    words = F.col("words")

    def possible(mask: str) -> Column:
        keys = F.transform(windows(words, mask), lambda at: F.struct(
            at.alias("doc_at"), masked_hash(words, at, mask).alias("key")))
        return F.filter(keys, lambda seed: may_hold(bits, seed["key"]))

    hits = F.concat(*map(possible, MASKS))
    hits = texts.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")
    aligned = hits.join(seeds, "key").select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("doc_word"))
    aligned.distinct().write.parquet(f"{folder}/aligned")

    # Only documents with hits are split into words again, after the join.
    pairs = spark.read.parquet(f"{folder}/aligned").join(items, "item_id").join(docs.select("doc_id", "text"), "doc_id")
    pairs = pairs.withColumn("words", word_hashes(F.col("text"))).drop("text")
    # With two uses of the words, Spark computes them once per row and not in each comparison.
    inside = lambda at: (at >= 0) & (at < F.size("words"))
    same = F.transform("item", lambda word, at: F.when(
        inside(at + F.col("doc_word")), F.get("words", at + F.col("doc_word")) == word).otherwise(False))
    pairs = pairs.withColumn("same", same).withColumn("score", overlap_score(F.col("same")))
    needed = F.least(F.lit(min_score), F.ceil(F.size("item") * 0.7))
    found = pairs.where(F.col("score") >= needed).select(
        "doc_id", "item_id", F.struct(
            F.size(F.filter("same", lambda s: s)).alias("same_words"), (-F.col("doc_word")).alias("_back"),
            F.size("item").alias("item_words")).alias("best"))
    return found.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).select(
        "doc_id", "item_id", (-F.col("best._back")).alias("doc_word"), "best.item_words", "best.same_words")
