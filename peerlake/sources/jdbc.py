"""Read the source tables from a relational database with Spark's JDBC reader.

Large tables are read in parallel slices of their numeric ``id`` (``partitionColumn``
with bounds taken from the table), so no single task pulls a whole table; filters
and column selections that Spark pushes down are executed by the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlake.sources.tables import SourceTables

# Tables large enough to read in parallel slices of their id.
SLICED = {"peer_review_comments", "peer_reviews", "canvas_submissions", "canvas_students"}


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    slices: int = 0, bounds: tuple[int, int] | None = None) -> DataFrame:
    """One table, its times zone-less as stored; with ``slices`` > 1 and id ``bounds``, a parallel range read."""
    properties = {"preferTimestampNTZ": "true", **properties}
    if slices > 1 and bounds is not None:
        low, high = bounds
        return spark.read.jdbc(url, table, column="id", lowerBound=low, upperBound=high + 1,
                               numPartitions=slices, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_sources(spark: SparkSession, url: str, properties: dict[str, str],
                      slices: int = 64, schema: str | None = None) -> SourceTables:
    """All eight source tables, with declared types enforced."""
    frames = {}
    for name in SourceTables.NAMES.values():
        qualified = f"{schema}.{name}" if schema else name
        bounds = None
        if name in SLICED and slices > 1:
            b = read_jdbc_table(spark, url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {qualified}) b",
                                properties).first()
            bounds = (b[0], b[1]) if b is not None and b[0] is not None else None
        frames[name] = read_jdbc_table(spark, url, qualified, properties,
                                       slices if bounds else 0, bounds)
    return SourceTables.from_frames(frames)
