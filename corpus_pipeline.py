"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, source_dir), and its result is written as Parquet and read again as the
next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlake.llm import decontamination, exact_copies, language, mixing, similarity
from peerlake.session import Workspace


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language the identifier rejects."""
    return language.keep_known_languages(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similarity.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", without_exact_copies),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, source_dir), f"stage-{step}")
        if step:
            work.drop(f"stage-{step - 1}")
    return docs
