"""Analyses of comment text: normalised text, repeats, vocabulary."""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from peerlake.functions.shipping import ship_by_value
from peerlake.functions.text import by_ascii, normalize_text_py, with_normalized_text, with_terms
from peerlake.operators.extract import distinct_comments
from peerlake.operators.links import comment_reviews
from peerlake.sources.tables import SourceTables

ship_by_value(__name__)

_TERM = regex.compile(r"[\p{L}\p{Nd}]+")


def word_tokens_py(value: str | None) -> list[str]:
    """Lower-cased words of the normalised text (for shingling)."""
    cleaned = normalize_text_py(value)
    if cleaned is None:
        return []
    return _TERM.findall(cleaned.lower())


def comment_text_normalized(comments: DataFrame) -> DataFrame:
    """One row per comment id: cleaned text and its length in code points."""
    rows = with_normalized_text(
        distinct_comments(comments).select(F.col("id").alias("CommentID"), "comment"),
        "comment", "text_norm")
    return rows.select("CommentID", "text_norm",
                       F.coalesce(F.char_length("text_norm"), F.lit(0)).cast("int").alias("char_count"))


def repeated_comment_text(tables: SourceTables, min_chars: int = 20) -> DataFrame:
    """Reviewers who pasted the same substantial comment into several reviews."""
    rows = (with_normalized_text(comment_reviews(tables, ("id", "comment")), "comment", "text_norm")
            .where(F.char_length("text_norm") >= min_chars))
    return (rows.groupBy(F.col("student_id").alias("ReviewerID"), "text_norm")
            .agg(F.count_distinct("peer_review_id").alias("reviews"),
                 F.count_distinct("id").alias("comments"))
            .where(F.col("reviews") >= 2))


def top_terms_per_criterion(tables: SourceTables, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms per known criterion (a top-k report).

    A comment's terms are sorted, so that the first of equal ones stands for the comment; tasks then hold
    two numbers per term and no comment ids.
    """
    known = tables.criteria.select(F.col("id").alias("criterion_id"))
    rows = with_terms(distinct_comments(tables.comments).select("id", "criterion_id", "comment")
                      .join(known, "criterion_id", "left_semi"), "comment", "_terms")
    rows = (rows.select("criterion_id", F.sort_array("_terms").alias("_terms"))
            .select("criterion_id", F.explode(F.transform("_terms", lambda term, at: F.struct(
                term.alias("term"), ((at == 0) | (term != F.get("_terms", at - 1))).alias("first")))).alias("_t"))
            .select("criterion_id", "_t.term", "_t.first"))
    counts = (rows.groupBy(F.col("criterion_id").alias("CriterionID"), "term")
              .agg(F.count(F.lit(1)).alias("occurrences"),
                   F.count_if("first").alias("comments")))
    order = Window.partitionBy("CriterionID").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("CriterionID", "rank", "term", "occurrences", "comments"))


@F.pandas_udf(ArrayType(StringType()))
def _words_udf(values: pd.Series) -> pd.Series:
    return values.map(word_tokens_py, na_action="ignore")


def with_words(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: :func:`word_tokens_py` of ``source`` (JVM-side for ASCII text)."""
    empty = F.array().cast("array<string>")
    jvm = F.coalesce(F.regexp_extract_all(F.lower(F.col(source)), F.lit("[a-z0-9]+"), 0), empty)
    return by_ascii(df, source, target, jvm, lambda text: F.coalesce(_words_udf(text), empty))


def word_shingles(words: F.Column, size: int = 3) -> F.Column:
    """Distinct runs of ``size`` consecutive words, as 64-bit hashes."""
    starts = F.sequence(F.lit(1), F.size(words) - (size - 1))
    shingles = F.transform(starts, lambda i: F.concat_ws(" ", F.slice(words, i, size)))
    return F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))


def minhash_signatures(shingle_rows: DataFrame, hashes: int) -> DataFrame:
    """(id, m0 .. m{hashes-1}): MinHash i is the smallest hash of a comment's shingles
    under the i-th seeded hash function. Computed as one grouped aggregate over the
    exploded shingles (partial aggregation map-side, whole-stage code generation)."""
    return shingle_rows.groupBy("id").agg(
        *[F.min(F.xxhash64(F.col("shingle"), F.lit(i))).alias(f"m{i}") for i in range(hashes)])


def band_keys(bands: int, rows: int) -> F.Column:
    """LSH band keys: band b hashes MinHash values b*rows .. b*rows+rows-1. Two sets
    share a band with probability 1 - (1 - J^rows)^bands for Jaccard similarity J."""
    return F.array(*[F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + r}") for r in range(rows)])
                     for b in range(bands)])


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_comments(tables: SourceTables, threshold: float = 0.8, bands: int = 16,
                            rows: int = 4, shingle_words: int = 3) -> DataFrame:
    """Pairs of near-identical comments by different reviewers on one assignment.

    Comments of an assignment with the same shingles form a class, for which one of them is compared.
    Candidates come from MinHash LSH: classes meet only when they share an
    (assignment, band, key) bucket, so no assignment's comments are paired
    exhaustively; each candidate is then checked with its exact Jaccard
    similarity of word 3-shingles and kept at ``threshold`` or above. With 16
    bands of 4 rows a pair at similarity 0.8 is a candidate with probability
    above 0.999. Buckets are 64-bit numbers, and only those that several classes share are joined.
    """
    from peerlake.operators.links import comment_submissions
    from peerlake.session import Workspace

    work = Workspace(tables.comments.sparkSession, "near-duplicates")
    docs = (with_words(comment_submissions(tables, ("id", "comment"))
                       .select("id", "student_id", F.col("assignment_id").alias("PromptID"), "comment"),
                       "comment", "_words")
            .where((F.size("_words") >= shingle_words) & F.col("PromptID").isNotNull())
            .select("id", "student_id", "PromptID", F.sort_array(word_shingles(F.col("_words"), shingle_words))
                    .alias("shingles")))
    docs = work.store(docs.withColumn("text_class", F.xxhash64("PromptID", "shingles")), "shingles")
    members = docs.select("id", "student_id", "PromptID", "text_class")
    first = members.groupBy("text_class").agg(F.min("id").alias("id"))
    heads = work.store(docs.join(first, ["text_class", "id"], "left_semi").select("text_class", "PromptID", "shingles"), "classes")
    signatures = minhash_signatures(heads.select(F.col("text_class").alias("id"), F.explode("shingles").alias("shingle")),
                                    bands * rows)
    buckets = (signatures.select("id", band_keys(bands, rows).alias("keys")).join(
        heads.select(F.col("text_class").alias("id"), "PromptID"), "id")
        .select("id", F.explode(F.transform("keys", lambda key: F.xxhash64("PromptID", key))).alias("bucket")))
    buckets = work.store(buckets, "buckets")
    shared = work.store(buckets.join(buckets.groupBy("bucket").count().where("count > 1"), "bucket", "left_semi"), "shared")
    work.drop("buckets")
    a, b = shared.select("bucket", F.col("id").alias("low")), shared.select("bucket", F.col("id").alias("high"))
    candidates = a.join(b, "bucket").where("low < high").select("low", "high").distinct()
    left = heads.select(F.col("text_class").alias("low"), F.col("PromptID").alias("_pa"), F.col("shingles").alias("_sa"))
    right = heads.select(F.col("text_class").alias("high"), F.col("PromptID").alias("_pb"), F.col("shingles").alias("_sb"))
    alike = (candidates.join(left, "low").join(right, "high").where("_pa = _pb")
             .select("low", "high", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity"))
             .where(F.col("similarity") >= threshold))
    # Every class is also alike to itself; either comment of a pair may have the smaller id.
    same = members.groupBy("text_class").count().where("count > 1").select(
        F.col("text_class").alias("low"), F.col("text_class").alias("high"), F.lit(1.0).alias("similarity"))
    alike = work.store(alike.unionByName(same), "alike")
    one = members.select(F.col("text_class").alias("low"), F.col("id").alias("_a"), F.col("student_id").alias("_by_a"), "PromptID")
    other = members.select(F.col("text_class").alias("high"), F.col("id").alias("_b"), F.col("student_id").alias("_by_b"))
    return (alike.join(one, "low").join(other, "high")
            .where((F.col("_by_a") != F.col("_by_b")) & (F.col("_a") != F.col("_b"))
                   & ((F.col("low") != F.col("high")) | (F.col("_a") < F.col("_b"))))
            .select(F.least("_a", "_b").alias("comment_low"), F.greatest("_a", "_b").alias("comment_high"), "PromptID", "similarity"))
