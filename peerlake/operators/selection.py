"""Course selection: courses with a peer-review assignment due in a trailing window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.time import months_before, ntz
from peerlake.sources.tables import SourceTables

DEFAULT_MONTHS = 4


def validate_months(months: int) -> int:
    """The look-back must be a positive whole number of months."""
    if isinstance(months, bool) or not isinstance(months, int) or months <= 0:
        raise ValueError(f"months must be a positive integer, got {months!r}")
    return months


def peer_review_due_dates(assignments: DataFrame) -> DataFrame:
    """Assignments flagged for peer review (flag == 1) that have a course and a due date."""
    return (assignments
            .where((F.col("is_peer_review_assignment").cast("int") == 1)
                   & F.col("course_id").isNotNull() & F.col("due_date_utc").isNotNull())
            .select("course_id", "due_date_utc"))


def rank_courses(courses: DataFrame) -> DataFrame:
    """Add ``course_rank``: 1-based, newest ``latest_due`` first, then ``id``.

    The window is global, but it runs over the course list (one row per course),
    never over comment rows.
    """
    order = Window.orderBy(F.col("latest_due").desc(), F.col("id").asc())
    return courses.withColumn("course_rank", F.row_number().over(order).cast("int"))


def active_courses(tables: SourceTables, as_of: dt.datetime | str,
                   months: int = DEFAULT_MONTHS) -> DataFrame:
    """Courses with a peer-review assignment due from ``as_of`` minus ``months``
    calendar months up to ``as_of``, both ends inclusive.

    Returns ``id, name, latest_due, course_rank``. A course id with no course row is
    still listed, with a NULL name. Only the window start depends on ``months``.
    """
    validate_months(months)
    end = ntz(as_of)
    start = months_before(end, months)
    due = peer_review_due_dates(tables.assignments)
    latest = (due.where(F.col("due_date_utc").between(start, end))
              .groupBy(F.col("course_id").alias("id"))
              .agg(F.max("due_date_utc").alias("latest_due")))
    names = tables.courses.select("id", "name")
    listed = latest.join(names, "id", "left").select("id", "name", "latest_due")
    return rank_courses(listed)


def active_course_sweep(tables: SourceTables, as_of: dt.datetime | str,
                        months_values=range(1, 13)) -> DataFrame:
    """The course list for every look-back in ``months_values`` from a single scan.

    Each qualifying assignment is tagged with every look-back whose window holds it
    (a small explode over at most len(months_values) values), then grouped once.
    """
    values = sorted({validate_months(m) for m in months_values})
    end = ntz(as_of)
    due = peer_review_due_dates(tables.assignments).where(
        F.col("due_date_utc").between(months_before(end, max(values)), end))
    tagged = (due.withColumn("months", F.explode(F.array(*[F.lit(m) for m in values])))
              .where(F.col("due_date_utc") >= months_before(end, F.col("months"))))
    latest = (tagged.groupBy("months", F.col("course_id").alias("id"))
              .agg(F.max("due_date_utc").alias("latest_due")))
    names = tables.courses.select("id", "name")
    order = Window.partitionBy("months").orderBy(F.col("latest_due").desc(), F.col("id").asc())
    return (latest.join(names, "id", "left")
            .withColumn("course_rank", F.row_number().over(order).cast("int"))
            .select(F.col("months").cast("int"), "id", "name", "latest_due", "course_rank"))
