"""Shared link steps over the normalised source tables.

Every helper deduplicates comments by id first (rows sharing an id are copies) and
joins with explicit inner/left semantics, so counts are of distinct comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.extract import distinct_comments
from peerlake.sources.tables import SourceTables


COMMENT_COLUMNS = ("id", "comment", "commented_at_utc", "criterion_id")


def comment_reviews(tables: SourceTables, comment_cols=COMMENT_COLUMNS) -> DataFrame:
    """Distinct comments whose review exists, with the review's student and submission."""
    reviews = tables.reviews.select(F.col("id").alias("peer_review_id"), "student_id", "submission_id")
    return _with_review(tables, comment_cols, reviews)


def review_submissions(tables: SourceTables) -> DataFrame:
    """Reviews whose submission exists: review id, reviewer, submission, assignment, author."""
    subs = tables.submissions.select(F.col("id").alias("submission_id"), "assignment_id", "author_id")
    return (tables.reviews.select(F.col("id").alias("peer_review_id"), "student_id", "submission_id")
            .join(subs, "submission_id", "inner"))


def review_assignments(tables: SourceTables) -> DataFrame:
    """Reviews whose submission and assignment exist, with the course and due date."""
    assignments = tables.assignments.select(F.col("id").alias("assignment_id"), "course_id", "due_date_utc")
    return review_submissions(tables).join(assignments, "assignment_id", "inner")


def comment_submissions(tables: SourceTables, comment_cols=COMMENT_COLUMNS) -> DataFrame:
    """Distinct comments whose review and submission exist."""
    return _with_review(tables, comment_cols, review_submissions(tables))


def comment_assignments(tables: SourceTables, comment_cols=COMMENT_COLUMNS) -> DataFrame:
    """Distinct comments whose review, submission and assignment exist."""
    return _with_review(tables, comment_cols, review_assignments(tables))


def _with_review(tables: SourceTables, comment_cols, reviews: DataFrame) -> DataFrame:
    """Comments are the largest table: the small tables are joined first, and comments once, by review."""
    comments = distinct_comments(tables.comments).select("peer_review_id", *comment_cols)
    return comments.join(reviews, "peer_review_id", "inner")


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def zero_fill(df: DataFrame, *columns: str) -> DataFrame:
    return df.fillna(0, subset=list(columns))
