"""Activity reports over the source tables and the research table.

Each report is a grouped aggregate planned as a partial (map-side) and a final
aggregate; distinct counts use comments already deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.time import floor_seconds_between, micros_between
from peerlake.functions.text import code_points, is_blank
from peerlake.operators.extract import distinct_comments
from peerlake.operators.links import (
    comment_assignments, comment_reviews, comment_submissions, count_by, review_submissions,
    zero_fill,
)
from peerlake.sources.tables import SourceTables

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
HOUR_MICROS = 3600 * 1_000_000


def course_monthly_activity(tables: SourceTables) -> DataFrame:
    """Per course and calendar month: comments, reviews and active reviewers."""
    rows = (comment_assignments(tables, ("id", "commented_at_utc"))
            .where(F.col("commented_at_utc").isNotNull() & F.col("course_id").isNotNull()))
    return (rows.groupBy(F.col("course_id").alias("CourseID"),
                         F.trunc(F.to_date("commented_at_utc"), "month").alias("month"))
            .agg(F.count_distinct("id").alias("comments"),
                 F.count_distinct("peer_review_id").alias("reviews"),
                 F.count_distinct("student_id").alias("reviewers")))


def student_activity_summary(tables: SourceTables) -> DataFrame:
    """Per student: drafts submitted, reviews given, comments written and received."""
    submissions = count_by(tables.submissions.select(F.col("author_id").alias("StudentID")),
                           "StudentID", "submissions")
    given = count_by(tables.reviews.select(F.col("student_id").alias("StudentID")),
                     "StudentID", "reviews_given")
    written = count_by(comment_reviews(tables, ("id",)).select(F.col("student_id").alias("StudentID")),
                       "StudentID", "comments_written")
    received = count_by(comment_submissions(tables, ("id",))
                        .select(F.col("author_id").alias("StudentID")),
                        "StudentID", "comments_received")
    students = tables.students.select(F.col("id").alias("StudentID"))
    out = (students.join(submissions, "StudentID", "left").join(given, "StudentID", "left")
           .join(written, "StudentID", "left").join(received, "StudentID", "left"))
    return zero_fill(out, "submissions", "reviews_given", "comments_written",
                     "comments_received").select(
        "StudentID", "submissions", "reviews_given", "comments_written", "comments_received")


def assignment_review_summary(tables: SourceTables) -> DataFrame:
    """Per assignment: submissions, reviews, distinct reviewers, comments, rubrics."""
    subs = count_by(tables.submissions.select(F.col("assignment_id").alias("PromptID")),
                    "PromptID", "submissions")
    reviews = (review_submissions(tables)
               .groupBy(F.col("assignment_id").alias("PromptID"))
               .agg(F.count(F.lit(1)).alias("reviews"),
                    F.count_distinct("student_id").alias("reviewers")))
    comments = count_by(comment_submissions(tables, ("id",))
                        .select(F.col("assignment_id").alias("PromptID")), "PromptID", "comments")
    rubrics = count_by(tables.rubrics.select(F.col("reviewed_assignment_id").alias("PromptID")),
                       "PromptID", "rubric_count")
    out = (tables.assignments.select(F.col("id").alias("PromptID"), F.col("course_id").alias("CourseID"))
           .join(subs, "PromptID", "left").join(reviews, "PromptID", "left")
           .join(comments, "PromptID", "left").join(rubrics, "PromptID", "left"))
    return zero_fill(out, "submissions", "reviews", "reviewers", "comments", "rubric_count").select(
        "PromptID", "CourseID", "submissions", "reviews", "reviewers", "comments", "rubric_count")


def criterion_usage(tables: SourceTables) -> DataFrame:
    """Per criterion_id value (NULL included): description, comments, courses reached."""
    subs = tables.submissions.select(F.col("id").alias("submission_id"), "assignment_id")
    assignments = tables.assignments.select(F.col("id").alias("assignment_id"), "course_id")
    reviews = tables.reviews.select(F.col("id").alias("peer_review_id"), "submission_id")
    rows = (distinct_comments(tables.comments).select("id", "peer_review_id", "criterion_id")
            .join(reviews, "peer_review_id", "left")
            .join(subs, "submission_id", "left")
            .join(assignments, "assignment_id", "left"))
    counts = rows.groupBy(F.col("criterion_id").alias("CriterionID")).agg(
        F.count_distinct("id").alias("comments"),
        F.count_distinct("course_id").alias("courses"))
    names = tables.criteria.select(F.col("id").alias("CriterionID"),
                                   F.col("description").alias("Criterion"))
    return (counts.join(names, "CriterionID", "left")
            .select("CriterionID", "Criterion", "comments", "courses"))


def unreviewed_submissions(tables: SourceTables, courses: DataFrame) -> DataFrame:
    """Submissions in the listed courses that no review points at."""
    listed = courses.select(F.col("id").alias("CourseID")).distinct()
    assignments = (tables.assignments.select(F.col("id").alias("PromptID"),
                                             F.col("course_id").alias("CourseID"))
                   .join(listed, "CourseID", "left_semi"))
    reviewed = tables.reviews.select(F.col("submission_id").alias("SubmissionID"))
    return (tables.submissions.select(F.col("id").alias("SubmissionID"),
                                      F.col("assignment_id").alias("PromptID"),
                                      F.col("author_id").alias("AuthorID"))
            .join(assignments, "PromptID", "inner")
            .join(reviewed, "SubmissionID", "left_anti")
            .select("SubmissionID", "PromptID", "CourseID", "AuthorID"))


def reviews_without_comments(tables: SourceTables) -> DataFrame:
    """Reviews that received no comment row at all (blank comments count as comments)."""
    commented = tables.comments.select(F.col("peer_review_id").alias("ReviewID"))
    subs = tables.submissions.select(F.col("id").alias("SubmissionID"), "assignment_id")
    assignments = tables.assignments.select(F.col("id").alias("assignment_id"),
                                            F.col("course_id").alias("CourseID"))
    return (tables.reviews.select(F.col("id").alias("ReviewID"),
                                  F.col("submission_id").alias("SubmissionID"),
                                  F.col("student_id").alias("ReviewerID"))
            .join(commented, "ReviewID", "left_anti")
            .join(subs, "SubmissionID", "left")
            .join(assignments, "assignment_id", "left")
            .select("ReviewID", "SubmissionID", "ReviewerID", "CourseID"))


def self_reviews(tables: SourceTables) -> DataFrame:
    """Reviews whose reviewer is the author of the reviewed submission."""
    selfies = (review_submissions(tables)
               .where(F.col("author_id").isNotNull() & (F.col("student_id") == F.col("author_id"))))
    comments = count_by(distinct_comments(tables.comments).select("peer_review_id"),
                        "peer_review_id", "comments")
    return zero_fill(selfies.join(comments, "peer_review_id", "left"), "comments").select(
        F.col("peer_review_id").alias("ReviewID"), F.col("submission_id").alias("SubmissionID"),
        F.col("student_id").alias("StudentID"), F.col("assignment_id").alias("PromptID"),
        "comments")


def reciprocal_review_pairs(tables: SourceTables) -> DataFrame:
    """Pairs of students who reviewed each other on the same assignment.

    Each directed review is keyed by its unordered pair, so one aggregate counts both
    directions; no self-join of the reviews is needed.
    """
    directed = (review_submissions(tables)
                .where(F.col("author_id").isNotNull() & (F.col("author_id") != F.col("student_id"))))
    low = F.least("student_id", "author_id")
    high = F.greatest("student_id", "author_id")
    pairs = (directed.groupBy(F.col("assignment_id").alias("PromptID"),
                              low.alias("student_low"), high.alias("student_high"))
             .agg(F.sum((F.col("student_id") < F.col("author_id")).cast("bigint")).alias("low_to_high"),
                  F.sum((F.col("student_id") > F.col("author_id")).cast("bigint")).alias("high_to_low")))
    return pairs.where((F.col("low_to_high") > 0) & (F.col("high_to_low") > 0))


def reviewer_workload(tables: SourceTables) -> DataFrame:
    """Per assignment and reviewer: reviews given, comments and blank comments written."""
    reviews = (review_submissions(tables)
               .groupBy(F.col("assignment_id").alias("PromptID"), F.col("student_id").alias("ReviewerID"))
               .agg(F.count(F.lit(1)).alias("reviews")))
    comments = (comment_submissions(tables, ("id", "comment"))
                .groupBy(F.col("assignment_id").alias("PromptID"), F.col("student_id").alias("ReviewerID"))
                .agg(F.count(F.lit(1)).alias("comments"),
                     F.sum(is_blank(F.col("comment")).cast("bigint")).alias("blank_comments")))
    return zero_fill(reviews.join(comments, ["PromptID", "ReviewerID"], "left"),
                     "comments", "blank_comments").select(
        "PromptID", "ReviewerID", "reviews", "comments", "blank_comments")


def top_reviewers_per_course(extract: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` reviewers with most distinct comments per course (a top-k report)."""
    per = (extract.where(F.col("ReviewerID").isNotNull())
           .groupBy("CourseID", "ReviewerID")
           .agg(F.first("Reviewer", ignorenulls=True).alias("Reviewer"),
                F.count_distinct("CommentID").alias("comments")))
    order = Window.partitionBy("CourseID").orderBy(F.col("comments").desc(), F.col("ReviewerID").asc())
    return (per.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("CourseID", "rank", "ReviewerID", "Reviewer", "comments"))


def comment_timing_vs_due(tables: SourceTables) -> DataFrame:
    """Per assignment: comments before the due date, within a week after, and later."""
    rows = (comment_assignments(tables, ("id", "commented_at_utc"))
            .where(F.col("commented_at_utc").isNotNull() & F.col("due_date_utc").isNotNull())
            .withColumn("_us", micros_between(F.col("due_date_utc"), F.col("commented_at_utc"))))
    us = F.col("_us")
    return (rows.groupBy(F.col("assignment_id").alias("PromptID"))
            .agg(F.sum((us <= 0).cast("bigint")).alias("before_due"),
                 F.sum(((us > 0) & (us <= WEEK_MICROS)).cast("bigint")).alias("within_week"),
                 F.sum((us > WEEK_MICROS).cast("bigint")).alias("later"),
                 # Exact integer sum first, then one division per step.
                 (F.sum(us).cast("double") / F.count(F.lit(1)) / F.lit(float(HOUR_MICROS)))
                 .alias("mean_hours_after_due")))


def distinct_extract_comments(extract: DataFrame, *columns: str) -> DataFrame:
    """One row per (CourseID, CommentID) of the extract: rubric repeats collapse."""
    return extract.select("CourseID", "CommentID", *columns).dropDuplicates(["CourseID", "CommentID"])


def comment_length_stats(extract: DataFrame) -> DataFrame:
    """Per course: comments, shortest, longest and mean length, empty comments."""
    rows = (distinct_extract_comments(extract, "Comment").where(F.col("Comment").isNotNull())
            .withColumn("_len", code_points(F.col("Comment"))))
    return (rows.groupBy("CourseID")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.min("_len").cast("int").alias("min_chars"),
                 F.max("_len").cast("int").alias("max_chars"),
                 (F.sum("_len").cast("double") / F.count(F.lit(1))).alias("mean_chars"),
                 F.sum((F.col("_len") == 0).cast("bigint")).alias("empty")))


def active_students_per_course(extract: DataFrame) -> DataFrame:
    """Per course: distinct authors, reviewers, students (either role) and prompts."""
    base = (extract.groupBy("CourseID")
            .agg(F.count_distinct("AuthorID").alias("authors"),
                 F.count_distinct("ReviewerID").alias("reviewers"),
                 F.count_distinct("PromptID").alias("prompts")))
    people = (extract.select("CourseID", F.explode(F.array("AuthorID", "ReviewerID")).alias("_sid"))
              .groupBy("CourseID").agg(F.count_distinct("_sid").alias("students")))
    return base.join(people, "CourseID", "left").select(
        "CourseID", "authors", "reviewers", F.coalesce(F.col("students"), F.lit(0)).alias("students"),
        "prompts")


def course_share(counts: DataFrame) -> DataFrame:
    """Each listed course's share of research-table rows and its size rank.

    The windows run over the course list (one row per course), not over comments.
    """
    everything = Window.partitionBy()
    total = F.sum("CommentCount").over(everything)
    order = Window.orderBy(F.col("CommentCount").desc(), F.col("CourseID").asc())
    return counts.select(
        "CourseID", F.col("CommentCount").alias("rows"),
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("CommentCount") / total).alias("share"),
        F.row_number().over(order).cast("int").alias("size_rank"))


def prompt_criterion_matrix(extract: DataFrame) -> DataFrame:
    """Per assignment and criterion: rows, distinct comments and reviewers."""
    return (extract.groupBy("PromptID", "CriterionID")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("CommentID").alias("comments"),
                 F.count_distinct("ReviewerID").alias("reviewers")))


def first_comment_latency(tables: SourceTables) -> DataFrame:
    """Per submission: when its first peer comment arrived and how long that took."""
    subs = tables.submissions.where(F.col("submitted_at_utc").isNotNull()).select(
        F.col("id").alias("submission_id"), "submitted_at_utc")
    rows = (comment_reviews(tables, ("id", "commented_at_utc"))
            .where(F.col("commented_at_utc").isNotNull())
            .groupBy("submission_id")
            .agg(F.min("commented_at_utc").alias("first_comment_at"),
                 F.count(F.lit(1)).alias("comments")))
    return (subs.join(rows, "submission_id", "inner")
            .select(F.col("submission_id").alias("SubmissionID"), "first_comment_at",
                    floor_seconds_between(F.col("submitted_at_utc"), F.col("first_comment_at"))
                    .alias("latency_seconds"), "comments"))


def late_comments(extract: DataFrame, assignments: DataFrame, days: int = 7) -> DataFrame:
    """Comments made more than ``days`` days after their assignment's due date."""
    due = assignments.select(F.col("id").alias("PromptID"), "due_date_utc")
    rows = (extract.select("CommentID", "CourseID", "PromptID", "CommentTimeUTC")
            .dropDuplicates(["CommentID"])
            .join(due, "PromptID", "inner")
            .where(F.col("CommentTimeUTC").isNotNull() & F.col("due_date_utc").isNotNull()))
    late = micros_between(F.col("due_date_utc"), F.col("CommentTimeUTC")) > days * 24 * 3600 * 1_000_000
    return rows.where(late).select(
        "CommentID", "CourseID", "PromptID", "due_date_utc", "CommentTimeUTC",
        floor_seconds_between(F.col("due_date_utc"), F.col("CommentTimeUTC")).alias("delay_seconds"))


def blank_comment_rate(extract: DataFrame) -> DataFrame:
    """Per course: rows, rows without usable comment text, and their share."""
    return (extract.groupBy("CourseID")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(is_blank(F.col("Comment")).cast("bigint")).alias("blank_rows"))
            .withColumn("blank_share", F.col("blank_rows") / F.col("rows")))


def null_field_report(extract: DataFrame) -> DataFrame:
    """Per course: rows whose author, reviewer or criterion could not be resolved."""
    def count_if(cond):
        return F.sum(cond.cast("bigint"))
    return (extract.groupBy("CourseID")
            .agg(F.count(F.lit(1)).alias("rows"),
                 count_if(F.col("AuthorID").isNull()).alias("null_author"),
                 count_if(F.col("ReviewerID").isNull()).alias("null_reviewer"),
                 count_if(F.col("CriterionID").isNull()).alias("null_criterion"),
                 count_if(F.col("AuthorID").isNotNull() & F.col("Author").isNull())
                 .alias("null_author_name")))


def approx_distinct_reviewers(extract: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per course: HyperLogLog++ estimates of distinct reviewers and authors."""
    return (extract.groupBy("CourseID")
            .agg(F.approx_count_distinct("ReviewerID", rsd).alias("reviewers"),
                 F.approx_count_distinct("AuthorID", rsd).alias("authors")))


def approx_comment_length_quantiles(extract: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per course: approximate median, 90th and 99th percentile comment lengths
    (Greenwald-Khanna summaries merged in one aggregate; rank error <= n/accuracy)."""
    rows = (distinct_extract_comments(extract, "Comment").where(F.col("Comment").isNotNull())
            .withColumn("_len", code_points(F.col("Comment"))))
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("CourseID")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("CourseID", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))
