"""Whole-table jobs: each reads a folder's tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.llm import (
    curriculum,
    exact_dedup,
    host_rules,
    jaccard_join,
    line_dedup,
    packing,
    sharding,
    source_divergence,
    streaming_bpe,
    surrogates,
    token_alignment,
    token_counts,
    toxicity,
)
from parcelval.session import cut_lineage
from parcelval.sources.readers import table_path

SHARDS = 16
CONTEXT_TOKENS = 4096
# Demonstration key; pass a secret one to ``surrogates.replace_entities`` for data that leaves the house.
SURROGATE_KEY = "documents"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 16 shards by a weighted hash tree.

    ``law`` is ``key``: the id and the number of shards alone decide the shard.
    """
    plan = sharding.shard_plan(documents(spark, folder), sharding.even_tree(SHARDS))
    return plan.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
                       "region", "rack")


def match_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to and whether it stays."""
    return exact_dedup.match_copies(documents(spark, folder))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, and when."""
    docs = documents(spark, folder)
    sized = cut_lineage(docs.select("doc_id", "source", curriculum.word_count(docs.text).alias("size")))
    return curriculum.schedule(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text, the base rules' verdict and the verdict after its host's."""
    measured = host_rules.measure(documents(spark, folder)).select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return host_rules.judge(cut_lineage(measured)).drop("source")


def _tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read on the driver so that executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates, and how many were."""
    return surrogates.replace_entities(documents(spark, folder), SURROGATE_KEY).select("doc_id", "text", "n_replaced")


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The training sequences of all documents, one row per piece, with checksums of the ids."""
    pieces = packing.cut_documents(documents(spark, folder), _tokenizer("byte_bpe_50k.json", tokenizers))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.bucket_by_length(digests).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds the context length."""
    counted = token_counts.count_tokens(documents(spark, folder), _tokenizer("piece_bpe_32k.model", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after repeated ones are dropped, with a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    fifth = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    labels = spark.read.parquet(table_path(folder, "labels")).where(fifth != 0).select("doc_id", "toxic")
    scored = toxicity.score(documents(spark, folder), labels)
    return scored.select("doc_id", (fifth == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the near-duplicate component it belongs to."""
    return jaccard_join.similar_groups(documents(spark, folder))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in the corpus."""
    aligned = token_alignment.align_texts(documents(spark, folder), _tokenizer("byte_bpe_50k.json", tokenizers),
                                          _tokenizer("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = cut_lineage(aligned.withColumn("groups_sha256", digest).drop("groups"))
    rated = token_alignment.rate_links(stored, token_alignment.count_links(stored))
    return rated.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the vocabularies of a language's sources lie, and the terms that mark each source."""
    return source_divergence.audit(documents(spark, folder)).select("lang", "source", "part", "item", "value", "rank")


def round_trip_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the text that they spell."""
    model = _tokenizer("byte_bpe_50k.json", tokenizers)
    decoded = streaming_bpe.decode_tokens(streaming_bpe.encode_texts(documents(spark, folder), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
