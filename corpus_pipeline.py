"""Prepare a corpus for training: clean it, remove copies and test leaks, mix its sources.

Each stage takes (spark, docs, sf_dir), where docs has the columns of the
documents table and sf_dir is the folder of all tables, and works on all that
the stage before it kept.  `run` writes every stage's result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, line_dedup, minhash_dedup, mixing, toxicity
from eventide.session import scratch_path
from eventide.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the severity model rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document has one row each time that the mix takes it."""
    return mixing.mix_corpus(spark, docs)


STAGES = [
    ("toxicity", clean),
    ("line dedup", unique_lines),
    ("near-duplicate documents", unique_documents),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
