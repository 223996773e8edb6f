"""The corpus operators on the tables of one folder, each over whole tables and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm import (decontamination, exact_copies, language, licenses, mixing, personal_data, phrases, ranked_search,
                          sharding, similarity, vector_codes)
from peerlake.llm.tables import fold_ascii


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def mixed_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.words_taken(documents(spark, source_dir))


def repeated_phrases_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    return phrases.phrase_report(documents(spark, source_dir))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items found in each document."""
    return decontamination.contaminated(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and labels of each document."""
    return licenses.license_labels(documents(spark, source_dir))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return language.document_languages(documents(spark, source_dir))


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_report(documents(spark, source_dir))


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    docs = documents(spark, source_dir).withColumn("text_sha256", F.sha2(fold_ascii(F.col("text")), 256))
    return exact_copies.exact_copies(docs, ["doc_id", "text_sha256"]).select(
        "doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links."""
    return similarity.near_duplicates(documents(spark, source_dir)).select("doc_id", "class_id", "n_links", "copy_of")


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that each benchmark item's words rank highest."""
    return ranked_search.ranked_documents(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The compressed code of each embedding and what it loses."""
    return vector_codes.code_report(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of each document; shards hold equally many rows."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, source_dir).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                               F.crc32(text).alias("text_crc32"))
    return sharding.ring_shards(rows).select("doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                             F.lit(None).cast("int").alias("grown_shard"))
