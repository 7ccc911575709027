"""The operators of this package applied to whole tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import (
    chat,
    decontaminate,
    language_id,
    neighbours,
    packing,
    quality_rules,
    simhash,
    suffix_dedup,
    suffix_trees,
    token_alignment,
    token_files,
    toxicity,
)
from railyard.sources.tables import read_table


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once every repeated 200-byte string is removed."""
    return suffix_dedup.removal_digest(read_table(spark, folder, "documents"))


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once every repeated window of 35 words is removed."""
    return suffix_trees.removal_digest(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, verbatim or with other numbers and names."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("tag")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    rows = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return rows.selectExpr("doc_id", "lpad(lower(hex(fingerprint)), 16, '0') as fingerprint", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 2048 tokens."""
    return packing.packed(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in token files written and read back."""
    return token_files.written_and_read(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens by a byte-level and by a piece vocabulary face each other."""
    return token_alignment.alignments(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from the documents that are not held out."""
    return language_id.languages(read_table(spark, folder, "documents"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, rendered as one text."""
    return chat.maximal_conversations(read_table(spark, folder, "conversations"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels that are not held out."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures, and whether it passes the rules and survives the removal of its host's boilerplate."""
    return quality_rules.verdicts(read_table(spark, folder, "documents"))
