"""The per-course row-count ledger: resolving it, planning a sync, building the next one.

The sync compares only row counts (as the ledger stores nothing else): an edit,
a rename or a delete balanced by an insert keeps the count and is not noticed.
Use :func:`peerlake.operators.compare.content_diff` to catch those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.time import iso_local_text_to_ntz, run_stamp
from peerlake.sources.schemas import LEDGER_COLUMNS

NEW, UNCHANGED, UPDATED = "new", "unchanged", "updated"


def ledger_latest(ledger: DataFrame) -> DataFrame:
    """One authoritative row per CourseID.

    Repeated entries resolve to the latest CourseUploadTime (ISO-8601 local text,
    a missing fraction meaning .000000), then the higher CommentCount, then Course
    ascending with NULL last, then isPredicted true first. Columns are copied by name.
    """
    order = Window.partitionBy("CourseID").orderBy(
        iso_local_text_to_ntz(F.col("CourseUploadTime")).desc_nulls_last(),
        F.col("CommentCount").desc_nulls_last(),
        F.col("Course").asc_nulls_last(),
        F.col("isPredicted").desc_nulls_last())
    return (ledger.withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1).select(*LEDGER_COLUMNS))


def sync_plan(counts: DataFrame, latest: DataFrame) -> DataFrame:
    """Label each listed course new, unchanged or updated.

    ``counts``: CourseID, Course, CommentCount (one row per listed course, 0 included).
    ``latest``: the resolved ledger. Ledger courses that are not listed get no row.
    """
    recorded = latest.select("CourseID", F.col("CommentCount").alias("LedgerCount"))
    status = (F.when(F.col("LedgerCount").isNull(), F.lit(NEW))
              .when(F.col("LedgerCount") == F.col("CurrentCount"), F.lit(UNCHANGED))
              .otherwise(F.lit(UPDATED)))
    return (counts.select("CourseID", "Course", F.col("CommentCount").alias("CurrentCount"))
            .join(recorded, "CourseID", "left")
            .select("CourseID", "Course", "CurrentCount", "LedgerCount", status.alias("Status")))


def next_ledger(plan: DataFrame, latest: DataFrame, as_of: dt.datetime | str,
                written: DataFrame | None = None) -> DataFrame:
    """The ledger stored after a sync's writes.

    New and updated courses get a fresh row (listed name, current count, the run
    stamp, isPredicted false) -- but only when their write succeeded, if
    ``written`` (CourseID, ok) is given. Unchanged courses keep their ledger row
    verbatim. Courses that are no longer listed drop out.
    """
    fresh = plan.where(F.col("Status") != UNCHANGED)
    if written is not None:
        fresh = fresh.join(written.where(F.col("ok")).select("CourseID"), "CourseID", "left_semi")
    fresh = fresh.select(
        "CourseID", "Course", F.col("CurrentCount").alias("CommentCount"),
        F.lit(run_stamp(as_of)).alias("CourseUploadTime"), F.lit(False).alias("isPredicted"))
    carried = latest.join(plan.where(F.col("Status") == UNCHANGED).select("CourseID"),
                          "CourseID", "left_semi")
    return fresh.unionByName(carried.select(*LEDGER_COLUMNS))


def dropped_courses(latest: DataFrame, courses: DataFrame) -> DataFrame:
    """Ledger courses that are no longer listed: the next sync drops their entry
    but leaves their stored rows in place."""
    return (latest.join(courses.select(F.col("id").alias("CourseID")), "CourseID", "left_anti")
            .select("CourseID", "Course", "CommentCount", "CourseUploadTime"))


def ledger_drift(latest: DataFrame, full_extract: DataFrame, listed: DataFrame,
                 existing_courses: DataFrame) -> DataFrame:
    """How far each ledger entry is from the course's current full-table row count."""
    counts = full_extract.groupBy("CourseID").agg(F.count(F.lit(1)).alias("CurrentCount"))
    is_listed = listed.select(F.col("id").alias("CourseID"), F.lit(True).alias("Listed"))
    exists = existing_courses.select(F.col("id").alias("CourseID"), F.lit(True).alias("Exists"))
    current = F.coalesce(F.col("CurrentCount"), F.lit(0)).cast("bigint")
    return (latest.select("CourseID", F.col("CommentCount").alias("LedgerCount"))
            .join(counts, "CourseID", "left")
            .join(is_listed, "CourseID", "left")
            .join(exists.dropDuplicates(["CourseID"]), "CourseID", "left")
            .select("CourseID", "LedgerCount", current.alias("CurrentCount"),
                    (current - F.col("LedgerCount")).alias("Difference"),
                    F.coalesce(F.col("Listed"), F.lit(False)).alias("Listed"),
                    F.coalesce(F.col("Exists"), F.lit(False)).alias("Exists")))


def ledger_quality_report(ledger: DataFrame, courses: DataFrame) -> DataFrame:
    """Repeated entries, vanished courses, stale names and fraction-less stamps."""
    latest = ledger_latest(ledger).select("CourseID", F.col("Course").alias("_ledger_name"))
    per_course = ledger.groupBy("CourseID").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max((~F.col("CourseUploadTime").contains(".")).cast("int")).alias("_no_frac"))
    source = courses.select(F.col("id").alias("CourseID"), F.col("name").alias("_name"),
                            F.lit(True).alias("_exists"))
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    return (per_course.join(latest, "CourseID", "left").join(source, "CourseID", "left")
            .select("CourseID", "entries", exists.alias("course_exists"),
                    (exists & F.col("_ledger_name").eqNullSafe(F.col("_name"))).alias("name_matches"),
                    (F.col("_no_frac") == 1).alias("fraction_missing")))
