"""Row-level comparison of two versions of the research table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.sources.schemas import EXTRACT_COLUMNS


def content_diff(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Per course: stored and current rows, rows added and removed (as multisets of
    whole 13-column tuples, NULL equal to NULL), and whether an equal count hides a
    change -- what a count-only comparison misses.

    Both sides are tagged and grouped once on the full tuple (grouping treats NULLs
    as equal), so no join of the two tables is needed.
    """
    tagged = (stored.select(*EXTRACT_COLUMNS, F.lit(1).alias("_s"), F.lit(0).alias("_c"))
              .unionByName(current.select(*EXTRACT_COLUMNS, F.lit(0).alias("_s"), F.lit(1).alias("_c"))))
    per_tuple = tagged.groupBy(*EXTRACT_COLUMNS).agg(F.sum("_s").alias("_ns"), F.sum("_c").alias("_nc"))
    per_course = per_tuple.groupBy("CourseID").agg(
        F.sum("_ns").cast("bigint").alias("stored_rows"),
        F.sum("_nc").cast("bigint").alias("current_rows"),
        F.sum(F.greatest(F.col("_nc") - F.col("_ns"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("_ns") - F.col("_nc"), F.lit(0))).cast("bigint").alias("removed"))
    return per_course.withColumn(
        "same_count_changed",
        (F.col("stored_rows") == F.col("current_rows")) & (F.col("added") > 0))
