"""Checks on a fresh source copy: broken references, orphans, copies, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.extract import distinct_comments
from peerlake.sources.tables import SourceTables

# Foreign keys of the source tables: (child table, column, parent table).
REFERENCES = (
    ("peer_review_comments", "peer_review_id", "peer_reviews"),
    ("peer_review_comments", "criterion_id", "criteria"),
    ("peer_reviews", "submission_id", "canvas_submissions"),
    ("peer_reviews", "student_id", "canvas_students"),
    ("canvas_submissions", "assignment_id", "canvas_assignments"),
    ("canvas_submissions", "author_id", "canvas_students"),
    ("canvas_assignments", "course_id", "canvas_courses"),
    ("rubrics", "reviewed_assignment_id", "canvas_assignments"),
)


def _one_reference(child: DataFrame, column: str, parent: DataFrame, name: str) -> DataFrame:
    parents = parent.select(F.col("id").alias("_pid")).distinct().withColumn("_hit", F.lit(True))
    ref = F.col(column)
    return (child.select(column).join(parents, ref == F.col("_pid"), "left")
            .agg(F.count(F.lit(1)).alias("child_rows"),
                 F.sum(ref.isNull().cast("bigint")).alias("null_refs"),
                 F.sum((ref.isNotNull() & F.col("_hit").isNull()).cast("bigint")).alias("dangling_refs"))
            .select(F.lit(name).alias("reference"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("child_rows", "null_refs", "dangling_refs")]))


def dangling_reference_report(tables: SourceTables) -> DataFrame:
    """Per foreign key: child rows, NULL references and references to no parent row."""
    frames = tables.by_name()
    frames["peer_review_comments"] = distinct_comments(tables.comments)
    parts = [_one_reference(frames[child], column, frames[parent], f"{child}.{column}")
             for child, column, parent in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def orphan_comments(tables: SourceTables) -> DataFrame:
    """Comments that cannot reach a course, with the first missing link named."""
    reviews = tables.reviews.select(F.col("id").alias("peer_review_id"), "submission_id",
                                    F.lit(True).alias("_r"))
    subs = tables.submissions.select(F.col("id").alias("submission_id"), "assignment_id",
                                     F.lit(True).alias("_s"))
    assignments = tables.assignments.select(F.col("id").alias("assignment_id"), "course_id",
                                            F.lit(True).alias("_a"))
    courses = tables.courses.select(F.col("id").alias("course_id"), F.lit(True).alias("_c"))
    rows = (distinct_comments(tables.comments).select(F.col("id").alias("CommentID"), "peer_review_id")
            .join(reviews, "peer_review_id", "left")
            .join(subs, "submission_id", "left")
            .join(assignments, "assignment_id", "left")
            .join(courses, "course_id", "left"))
    reason = (F.when(F.col("_r").isNull(), "review_missing")
              .when(F.col("_s").isNull(), "submission_missing")
              .when(F.col("_a").isNull(), "assignment_missing")
              .when(F.col("_c").isNull(), "course_missing"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("CommentID", "peer_review_id", "reason"))


def duplicate_comment_rows(comments: DataFrame) -> DataFrame:
    """Comment ids held on two or more rows, and whether those rows are identical."""
    copies = comments.groupBy(F.col("id").alias("CommentID")).agg(F.count(F.lit(1)).alias("copies"))
    variants = (comments.distinct().groupBy(F.col("id").alias("CommentID"))
                .agg(F.count(F.lit(1)).alias("_variants")))
    return (copies.where(F.col("copies") >= 2).join(variants, "CommentID", "inner")
            .select("CommentID", "copies", (F.col("_variants") == 1).alias("identical")))


def rubric_fanout_report(tables: SourceTables) -> DataFrame:
    """Assignments with several rubrics and the extra research rows that produces."""
    rubrics = (tables.rubrics.groupBy(F.col("reviewed_assignment_id").alias("PromptID"))
               .agg(F.count(F.lit(1)).alias("rubric_count"))
               .where(F.col("rubric_count") >= 2)
               .join(tables.assignments.select(F.col("id").alias("PromptID")), "PromptID", "left_semi"))
    reviews = tables.reviews.select(F.col("id").alias("peer_review_id"), "submission_id")
    subs = tables.submissions.select(F.col("id").alias("submission_id"),
                                     F.col("assignment_id").alias("PromptID"))
    comments = (distinct_comments(tables.comments).select("id", "peer_review_id")
                .join(reviews, "peer_review_id", "inner").join(subs, "submission_id", "inner")
                .join(rubrics.select("PromptID"), "PromptID", "left_semi")
                .groupBy("PromptID").agg(F.count(F.lit(1)).alias("comments")))
    n = F.coalesce(F.col("comments"), F.lit(0)).cast("bigint")
    return (rubrics.join(comments, "PromptID", "left")
            .select("PromptID", "rubric_count", n.alias("comments"),
                    (n * (F.col("rubric_count") - 1)).alias("extra_rows")))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs and exact distinct non-NULL values (one aggregate)."""
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("filled"),
                        F.col(f"_d{i}").alias("distinct_count")) for i, c in enumerate(columns)]
    return (wide.select("_rows", F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table_name).alias("table_name"), F.col("e.column_name").alias("column_name"),
                    F.col("_rows").alias("rows"),
                    (F.col("_rows") - F.col("e.filled")).alias("null_count"),
                    F.col("e.distinct_count").cast("bigint").alias("distinct_count")))


def source_table_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of every given table (as stored)."""
    return reduce(DataFrame.unionByName, [table_profile(df, name) for name, df in frames.items()])
