"""Prepare a folder's ``documents`` for training a language model.

``run`` passes the documents through five stages. Each works on all that the one
before it kept, is written as Parquet and read again, so a lost machine costs one
stage at most. ``STAGES`` names them in order; every function takes the session,
the documents so far and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm import byte_pairs, contamination, language, near_duplicates, secret_scan
from hitpath.llm.storage import read_table, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language, such as those without any letter."""
    return language.in_a_known_language(docs, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical texts."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``, also with other values."""
    return contamination.without_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials that only their owner holds; the documents stay."""
    masked = secret_scan.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, decoded again to check them."""
    return byte_pairs.encode_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_questions),
    ("secret_scan", mask_secrets),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the stored token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
