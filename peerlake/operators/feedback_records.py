"""All peer feedback on a submitted draft as one nested record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.extract import distinct_comments
from peerlake.sources.tables import SourceTables

COMMENTS_DDL = "array<struct<CommentID:bigint,CriterionID:bigint,Criterion:string,Comment:string,CommentTimeUTC:timestamp_ntz>>"
REVIEWS_DDL = f"array<struct<ReviewID:bigint,ReviewerID:bigint,comments:{COMMENTS_DDL}>>"


def listed(*columns: str):
    """The rows of a group as structs, by their first column."""
    return F.array_sort(F.collect_list(F.struct(*columns)))


def or_empty(column: str, ddl: str):
    return F.coalesce(F.col(column), F.array().cast(ddl)).alias(column)


def submission_feedback_records(tables: SourceTables) -> DataFrame:
    """One row per submission whose assignment and course exist, with its reviews and their comments.

    Reviews are ordered by ReviewID, comments by CommentID; each comment id stands once, whatever the
    number of rubrics. No review, or no comment, gives an empty list; an unknown student or criterion a
    NULL id. Comments are shuffled once, by review, for removing copies as well as for gathering.
    """
    criteria = tables.criteria.select(F.col("id").alias("CriterionID"), F.col("description").alias("Criterion"))
    comments = (distinct_comments(tables.comments)
                .join(criteria, F.col("criterion_id") == F.col("CriterionID"), "left")
                .select(F.col("peer_review_id").alias("ReviewID"), F.col("id").alias("CommentID"), "CriterionID",
                        "Criterion", F.col("comment").alias("Comment"), F.col("commented_at_utc").alias("CommentTimeUTC"))
                .groupBy("ReviewID")
                .agg(listed("CommentID", "CriterionID", "Criterion", "Comment", "CommentTimeUTC").alias("comments")))
    reviewers = tables.students.select(F.col("id").alias("ReviewerID"))
    reviews = (tables.reviews.select(F.col("id").alias("ReviewID"), "student_id", F.col("submission_id").alias("SubmissionID"))
               .join(reviewers, F.col("student_id") == F.col("ReviewerID"), "left")
               .join(comments, "ReviewID", "left")
               .select("SubmissionID", "ReviewID", "ReviewerID", or_empty("comments", COMMENTS_DDL))
               .groupBy("SubmissionID").agg(listed("ReviewID", "ReviewerID", "comments").alias("reviews")))
    courses = tables.courses.select(F.col("id").alias("CourseID"))
    prompts = (tables.assignments.select(F.col("id").alias("PromptID"), F.col("course_id").alias("CourseID"))
               .join(courses, "CourseID", "left_semi"))
    authors = tables.students.select(F.col("id").alias("AuthorID"))
    return (tables.submissions.select(F.col("id").alias("SubmissionID"), F.col("assignment_id").alias("PromptID"),
                                      "author_id", F.col("submitted_at_utc").alias("SubmittedAtUTC"))
            .join(prompts, "PromptID")
            .join(authors, F.col("author_id") == F.col("AuthorID"), "left")
            .join(reviews, "SubmissionID", "left")
            .select("SubmissionID", "PromptID", "CourseID", "AuthorID", "SubmittedAtUTC", or_empty("reviews", REVIEWS_DDL)))
