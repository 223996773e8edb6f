"""The research-table extract: one flat 13-column row per comment per rubric.

Join plan (written outward from the selected courses, since cost-based reordering
is off by default):

1. assignments of the listed courses, named by their course (inner joins: a
   comment whose course is missing or unlisted can never appear);
2. submissions of those assignments, then the reviews of those submissions
   (inner), each side named by its student (left joins: a missing student gives
   NULL name and id);
3. the comments cut to those reviews by a join on ``peer_review_id``, and only then
   freed of copied rows, which reuses the join's partitioning;
4. the criterion (left join) and the rubric fan-out, which repeats a row once per
   rubric of its assignment by exploding a per-assignment count instead of joining
   the rubric table to the comment rows.

Broadcasts are left to the planner: Spark broadcasts a side only when its
estimated (static) or measured (AQE, at runtime) size is under
``spark.sql.autoBroadcastJoinThreshold``; larger sides are shuffle-joined, and AQE
splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.selection import DEFAULT_MONTHS, active_courses
from peerlake.sources.schemas import EXTRACT_COLUMNS
from peerlake.sources.tables import SourceTables

# Internal column: the comment's own criterion_id, the last sort key of the files
# (CriterionID is NULL when the criterion row is missing; this one is not).
CRITERION_KEY = "_criterion_key"


def distinct_comments(comments: DataFrame) -> DataFrame:
    """One row per comment id (rows sharing an id are copies of each other).

    The deduplication is keyed by (peer_review_id, id), which is the same thing for
    copies, and hash-partitioned by peer_review_id so that the following join to the
    reviews reuses the partitioning instead of shuffling the comments again.
    """
    return comments.repartition("peer_review_id").dropDuplicates(["peer_review_id", "id"])


def rubric_copies(rubrics: DataFrame) -> DataFrame:
    """Per assignment, how many rubrics are attached (PromptID, rubric_n)."""
    return (rubrics.groupBy(F.col("reviewed_assignment_id").alias("PromptID"))
            .agg(F.count(F.lit(1)).alias("rubric_n")))


def listed_prompts(tables: SourceTables, course_ids: DataFrame | None) -> DataFrame:
    """Assignments of the listed (and existing) courses with names and rubric counts."""
    assignments = tables.assignments.select(
        F.col("id").alias("PromptID"), F.col("title").alias("Prompt"),
        F.col("course_id").alias("CourseID"))
    if course_ids is not None:
        assignments = assignments.join(
            course_ids.select(F.col("id").alias("CourseID")).distinct(), "CourseID", "left_semi")
    courses = tables.courses.select(F.col("id").alias("CourseID"), F.col("name").alias("Course"))
    return (assignments.join(courses, "CourseID", "inner")
            .join(rubric_copies(tables.rubrics), "PromptID", "left")
            .withColumn("rubric_n", F.coalesce(F.col("rubric_n"), F.lit(1)).cast("int")))


def review_context(tables: SourceTables, prompts: DataFrame) -> DataFrame:
    """Reviews of submissions to ``prompts``, with author and reviewer resolved."""
    authors = tables.students.select(F.col("id").alias("AuthorID"),
                                     F.col("sortable_name").alias("Author"))
    reviewers = tables.students.select(F.col("id").alias("ReviewerID"),
                                       F.col("sortable_name").alias("Reviewer"))
    submissions = (tables.submissions
                   .select(F.col("id").alias("submission_id"),
                           F.col("assignment_id").alias("PromptID"),
                           F.col("author_id"))
                   .join(prompts, "PromptID", "inner")
                   .join(authors, F.col("author_id") == F.col("AuthorID"), "left")
                   .drop("author_id"))
    return (tables.reviews
            .select(F.col("id").alias("peer_review_id"), "student_id", "submission_id")
            .join(submissions, "submission_id", "inner")
            .join(reviewers, F.col("student_id") == F.col("ReviewerID"), "left")
            .drop("student_id", "submission_id"))


def extract_rows(tables: SourceTables, course_ids: DataFrame | None) -> DataFrame:
    """Extract rows for the courses in ``course_ids`` (column ``id``), or for every
    existing course when it is None; keeps the internal sort key column."""
    context = review_context(tables, listed_prompts(tables, course_ids))
    comments = tables.comments.select(
        "peer_review_id", F.col("id").alias("CommentID"), F.col("comment").alias("Comment"),
        F.col("commented_at_utc").alias("CommentTimeUTC"),
        F.col("criterion_id").alias(CRITERION_KEY))
    criteria = tables.criteria.select(F.col("id").alias("CriterionID"),
                                      F.col("description").alias("Criterion"))
    joined = (comments.join(context, "peer_review_id", "inner").dropDuplicates(["peer_review_id", "CommentID"])
              .join(criteria, F.col(CRITERION_KEY) == F.col("CriterionID"), "left"))
    fanned = joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("rubric_n"))))
    return fanned.select(*EXTRACT_COLUMNS, CRITERION_KEY)


def project_extract(rows: DataFrame) -> DataFrame:
    """The 13 public columns, in order."""
    return rows.select(*EXTRACT_COLUMNS)


def review_extract(tables: SourceTables, course_ids: DataFrame) -> DataFrame:
    """Every comment of the listed courses, once per rubric of its assignment."""
    return project_extract(extract_rows(tables, course_ids))


def active_review_extract(tables: SourceTables, as_of: dt.datetime | str,
                          months: int = DEFAULT_MONTHS) -> DataFrame:
    """Course selection followed by the extract of the selected courses."""
    return review_extract(tables, active_courses(tables, as_of, months))


def full_backfill_extract(tables: SourceTables) -> DataFrame:
    """The extract for every course that exists, with no window or flag test."""
    return project_extract(extract_rows(tables, None))


def extract_as_of(tables: SourceTables, cutoff: dt.datetime | str,
                  months: int = DEFAULT_MONTHS) -> DataFrame:
    """The extract an earlier run at ``cutoff`` produced: courses selected at that
    time and only the comments made by then."""
    past = tables.comments_as_of(cutoff)
    return review_extract(past, active_courses(past, cutoff, months))


def course_slice(extract: DataFrame, course_id: int) -> DataFrame:
    """One course's rows of the extract (a partition filter on a stored table)."""
    return extract.where(F.col("CourseID") == F.lit(course_id).cast("bigint"))


def course_comment_counts(courses: DataFrame, extract: DataFrame) -> DataFrame:
    """Extract rows per listed course, zero for a listed course without rows.

    The count is a partial + final hash aggregate on CourseID, so only one row per
    course and map task crosses the network.
    """
    counts = extract.groupBy("CourseID").agg(F.count(F.lit(1)).alias("CommentCount"))
    listed = courses.select(F.col("id").alias("CourseID"), F.col("name").alias("Course"))
    return (listed.join(counts, "CourseID", "left")
            .select("CourseID", "Course",
                    F.coalesce(F.col("CommentCount"), F.lit(0)).cast("bigint").alias("CommentCount")))
