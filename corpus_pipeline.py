"""A training corpus from raw documents: filter, de-duplicate, decontaminate and pack.

Each stage takes ``(spark, docs, folder)`` and returns what the next one gets;
all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.llm import decontaminate, language_id, packing, simhash, suffix_dedup
from railyard.llm.queries import tokenizer
from railyard.session import written
from railyard.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: no text, or no letters in it."""
    return language_id.in_some_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out every byte string of 200 bytes that stands elsewhere too."""
    return suffix_dedup.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontaminate.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of what is left into training sequences."""
    return packing.packed(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeats", cut_repeats),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "pipeline")
    return docs
