"""What students had received and given in peer feedback by the time they submitted a draft."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.time import ntz_to_instant
from peerlake.operators.extract import distinct_comments
from peerlake.sources.tables import SourceTables

DRAFT, RECEIVED, GIVEN = "draft", "received", "given"


def feedback_events(tables: SourceTables) -> DataFrame:
    """(kind, student, submission, at): each dated comment, once for the student who got it
    and once for the one who gave it. Self-reviews are left out."""
    reviews = tables.reviews.select(F.col("id").alias("peer_review_id"), F.col("student_id").alias("reviewer"),
                                    F.col("submission_id").alias("submission"))
    drafts = tables.submissions.select(F.col("id").alias("submission"), F.col("author_id").alias("author"))
    lookup = reviews.join(drafts, "submission").where(~F.col("reviewer").eqNullSafe(F.col("author")))
    comments = distinct_comments(tables.comments.select("id", "peer_review_id", "commented_at_utc")).where("commented_at_utc is not null")
    sides = F.explode(F.array(F.struct(F.lit(RECEIVED).alias("kind"), F.col("author").alias("student")),
                              F.struct(F.lit(GIVEN).alias("kind"), F.col("reviewer").alias("student")))).alias("side")
    return (comments.join(lookup, "peer_review_id").select(sides, "submission", F.col("commented_at_utc").alias("at"))
            .select("side.kind", "side.student", "submission", "at").where("student is not null"))


def feedback_before_draft(tables: SourceTables) -> DataFrame:
    """One row per submission with an author and a time: how many drafts its author had submitted before, the
    comments received until then on other drafts, the latest of them, and the comments given.

    Drafts and comments of a student form one history in the order of time, which is read once.
    """
    drafts = tables.submissions.where("author_id is not null and submitted_at_utc is not null").select(
        F.lit(DRAFT).alias("kind"), F.col("author_id").alias("student"), F.col("id").alias("submission"), F.col("submitted_at_utc").alias("at"))
    history = drafts.unionByName(feedback_events(tables)).withColumn("moment", F.unix_micros(ntz_to_instant(F.col("at"))))
    received = F.col("kind") == RECEIVED
    # Beside each received comment: the latest one before it that was for another draft.
    in_turn = Window.partitionBy("student", "kind").orderBy("moment", "submission")
    switched = received & (F.lag("submission").over(in_turn) != F.col("submission"))
    history = history.withColumn("switch", F.when(switched, F.lag("at").over(in_turn)))
    history = history.withColumn("elsewhere", F.last("switch", ignorenulls=True).over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy("student").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    before_here = Window.partitionBy("student", "submission").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(received, F.struct("at", "submission", "elsewhere"))).over(before)
    return (history.select("*", F.count_if(F.col("kind") == DRAFT).over(before).alias("earlier_drafts"),
                           F.count_if(F.col("kind") == GIVEN).over(before).alias("given_comments"),
                           (F.count_if(received).over(before) - F.count_if(received).over(before_here)).alias("received_comments"),
                           latest.alias("latest"))
            .where(F.col("kind") == DRAFT)
            .select(F.col("submission").alias("SubmissionID"), F.col("student").alias("AuthorID"), F.col("at").alias("SubmittedAtUTC"),
                    "earlier_drafts", "received_comments",
                    F.when(F.col("latest.submission") == F.col("submission"), F.col("latest.elsewhere")).otherwise(F.col("latest.at")).alias("last_received_at"),
                    "given_comments"))
