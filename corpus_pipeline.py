"""From raw documents to training sequences.

Each stage gets what its predecessor kept, written as Parquet and read again.
All but the last return the columns of the documents table. Store a stage's
result before another stage starts: its own tables are deleted then.

Documents without text or words fail the quality rules and go first. A document
without a source is judged alone and mixed with others of no source. Rows that
repeat are one document from the second stage on.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from parcelval.llm import curriculum, exact_dedup, host_rules, jaccard_join, packing
from parcelval.session import collected_tables, cut_lineage, remove_tables
from parcelval.sources.readers import table_path

TOKENIZER = "byte_bpe_50k.json"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Tables that the stages so far have left.
_left: list[str] = []


def tidy(stage: Stage) -> Stage:
    """``stage``, deleting first what earlier stages left and its own documents don't need."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        remove_tables(spark, _left, docs)
        with collected_tables() as written:
            result = stage(spark, docs, folder)
        _left.extend(written)
        return result
    return run_stage


@tidy
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, alone and by their source."""
    return host_rules.keep_good(docs)


@tidy
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of similar texts."""
    return jaccard_join.drop_similar(docs)


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's target asks."""
    return curriculum.mix(docs)


@tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their token ids, bucketed by length."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as file:
        model = file.read()
    return packing.store_by_length(packing.cut_documents(docs, model))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    stored: list[str] = []
    for _, stage in STAGES[:-1]:
        result = stage(spark, docs, folder)
        with collected_tables() as written:
            docs = cut_lineage(result)
        remove_tables(spark, stored, docs)
        stored = written
    return STAGES[-1][1](spark, docs, folder)
