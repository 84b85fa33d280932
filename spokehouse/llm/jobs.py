"""Each operator applied to the corpus tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import (context_mixing, decontamination, disclosure, fill_in_middle, jaccard_join, language_id,
                            packing, passages, quality, ranked_search, sharding, token_counts, vector_search)
from spokehouse.llm.textops import utf8_size


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from profiles of three quarters of the corpus."""
    return language_id.held_out_languages(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    return quality.held_out_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the corpus lies in packed sequences of 4096 tokens, with checksums of the tokens."""
    return packing.piece_places(packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in eight shards of nearly equal bytes, with a checksum of its text there."""
    sharded = sharding.shard_documents(table(spark, folder, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return sharded.select("doc_id", (utf8_size(F.col("text")) + 1).alias("size"), checksum.alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of the corpus."""
    return context_mixing.score_texts(table(spark, folder, "documents"))


def gap_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with checksums of the result and of
    the text that can be restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document and the terms that reveal it: counts, places and a checksum of the places."""
    found = disclosure.find_personal_data(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.filter("spans", lambda s: s["kind"] != "term"))
    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
