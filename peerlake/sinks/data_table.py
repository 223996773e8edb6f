"""The warehouse data table: research rows in a catalog table partitioned by CourseID.

A course's rows (its *slice*) are one partition, so loading, replacing and removing a
course touch only that partition, and a reader filtering on CourseID prunes every other
one. The table is a managed Parquet table of the session's catalog:

* append     -- ``INSERT INTO``;
* replace    -- ``INSERT OVERWRITE`` in dynamic mode: only partitions that receive rows
  are rewritten;
* remove     -- ``ALTER TABLE ... DROP PARTITION``, which takes the partition out of the
  catalog and its files off the disk, for any number of courses in one statement.

* compact    -- a course's many small files are merged in a new folder, to which
  ``ALTER TABLE ... SET LOCATION`` then points its partition.

To keep the table between sessions the catalog must be a persistent one (a metastore).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from peerlake.operators.extract import rubric_copies
from peerlake.session import materialize
from peerlake.sources.schemas import EXTRACT_COLUMNS, EXTRACT_DDL, struct

KEY = "CourseID"
#: Partitions named in one DROP PARTITION statement.
DROPPED_AT_ONCE = 1000
#: A course is merged if it has more files than one for every so many bytes, and one besides.
SMALLEST_FILE = 64 << 20
#: What merged files aim at, in bytes before merging: these shrink when rows of many files share one.
MERGED_FILE = 4 * SMALLEST_FILE
#: Courses that are merged together before their partitions are switched over.
MERGED_AT_ONCE = 1000
#: Spark merges the tasks of a write up to this size or, if there is more to write, until each core has one.
LEAST_PER_TASK = "16k"
LEAST_PER_TASK_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def read_data_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows, research columns first; a missing table reads as empty."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], struct(EXTRACT_DDL))
    stored = spark.table(table)
    known = [c for c in EXTRACT_COLUMNS if c in stored.columns]
    return stored.select(*known, *(c for c in stored.columns if c not in known))


def create_data_table(spark: SparkSession, table: str, schema: StructType | None = None) -> None:
    """Create an empty table if none exists, with the research columns or, for rows of a
    team's own extract query, those of ``schema``."""
    columns = StructType([StructField(f.name, f.dataType) for f in schema or struct(EXTRACT_DDL)]).toDDL()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({KEY})")


@contextmanager
def _on_all_cores(spark: SparkSession) -> Iterator[None]:
    """Write small courses on all cores: opening their files takes longer than filling them, so few bytes can be much work."""
    before = spark.conf.get(LEAST_PER_TASK_KEY, None)
    spark.conf.set(LEAST_PER_TASK_KEY, LEAST_PER_TASK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LEAST_PER_TASK_KEY)
        else:
            spark.conf.set(LEAST_PER_TASK_KEY, before)


def _insert(rows: DataFrame, table: str, overwrite: bool) -> None:
    """Write rows, rebalanced by course: AQE merges small courses into one task and splits
    a hot course across several, so each partition gets a few well-sized files."""
    create_data_table(rows.sparkSession, table, rows.schema)
    columns = rows.sparkSession.table(table).columns
    with _on_all_cores(rows.sparkSession):
        rows.select(*columns).hint("rebalance", KEY).write.insertInto(table, overwrite=overwrite)


def of_courses(rows: DataFrame, courses: DataFrame) -> DataFrame:
    """The ``rows`` of ``courses`` (column CourseID). Only the course ids travel, as a broadcast: the catalog
    holds one partition for each of them anyway, while the rows are far too many to shuffle for this."""
    return rows.join(F.broadcast(courses.select(KEY)), KEY, "left_semi")


def append_slices(rows: DataFrame, table: str) -> None:
    """Append rows to their course partitions."""
    _insert(rows, table, overwrite=False)


def overwrite_slices(rows: DataFrame, table: str) -> None:
    """Replace the partitions of the courses present in ``rows``; others stay."""
    _insert(rows, table, overwrite=True)


def _held_courses(spark: SparkSession, table: str) -> DataFrame:
    """The courses that have a partition (column CourseID)."""
    return spark.sql(f"SHOW PARTITIONS {table}").select(
        F.substring_index("partition", "=", -1).try_cast("bigint").alias(KEY))


def remove_slices(spark: SparkSession, table: str, courses: DataFrame) -> None:
    """Drop the partitions of ``courses`` (column CourseID); a course without one is skipped.

    Only the ids of courses that have a partition reach the driver, which names them to the catalog.
    """
    _drop_partitions(spark, table, _held_courses(spark, table).join(courses.select(KEY).distinct(), KEY, "left_semi"))


def _drop_partitions(spark: SparkSession, table: str, courses: DataFrame) -> None:
    found = [r[0] for r in courses.collect()]
    for at in range(0, len(found), DROPPED_AT_ONCE):
        named = ", ".join(f"PARTITION ({KEY} = {course})" for course in found[at:at + DROPPED_AT_ONCE])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {named}")


def replace_slices(rows: DataFrame, table: str, courses: DataFrame) -> None:
    """Make the stored slice of each course in ``courses`` (column CourseID) equal its rows
    in ``rows``: partitions with rows are overwritten, those of courses without are dropped."""
    keys = courses.select(KEY).distinct()
    current = of_courses(rows, keys)
    overwrite_slices(current, table)
    remove_slices(rows.sparkSession, table, keys.join(current.select(KEY).distinct(), KEY, "left_anti"))


def wipe(spark: SparkSession, table: str) -> None:
    """Empty the whole table, keeping its schema.

    ``TRUNCATE`` alone would make each course's folder anew, one after the other, and leave its empty partition for
    every later reader to list. So the partitions go first, and it has only rows without a course left to remove.
    """
    create_data_table(spark, table)
    _drop_partitions(spark, table, _held_courses(spark, table).where(F.col(KEY).isNotNull()))
    spark.sql(f"TRUNCATE TABLE {table}")


def upsert_by_comment(source: DataFrame, table: str) -> None:
    """Upsert ``source`` into the table by CommentID.

    Every stored row whose CommentID occurs in ``source`` is replaced by all source
    rows with that id (rubric repeats kept); other rows stay. Only the partitions
    of affected courses are rewritten: the merged rows of those courses are staged
    first (the table cannot be overwritten while it is being read), then written
    with dynamic partition overwrite, and a course left without rows loses its partition.
    Merging the same source again changes nothing.
    """
    spark = source.sparkSession
    create_data_table(spark, table, source.schema)
    target = read_data_table(spark, table)
    src = source.select(*target.columns)
    ids = src.select("CommentID").distinct()
    touched = materialize(target.select(KEY, "CommentID").join(ids, "CommentID", "left_semi").select(KEY)
                          .unionByName(src.select(KEY)).distinct(), "upsert-keys")
    kept = of_courses(target, touched).join(ids, "CommentID", "left_anti")
    merged = materialize(kept.unionByName(src), "upsert-merge")
    replace_slices(merged, table, touched)


def repair_doubled_comments(table: str, rubrics: DataFrame) -> None:
    """Cut comments that were appended more than once to their right number of copies.

    A comment stands once for each rubric of its assignment, or once without any; its copies are equal,
    so any of them may go. Only the partitions of courses that hold a doubled comment are written. A
    second repair changes nothing.
    """
    stored = read_data_table(rubrics.sparkSession, table)
    copies = F.coalesce(F.col("rubric_n"), F.lit(1))
    counted = stored.where("CommentID IS NOT NULL").groupBy(KEY, "PromptID", "CommentID").agg(F.count(F.lit(1)).alias("_n"))
    doubled = (counted.join(rubric_copies(rubrics), "PromptID", "left").where(F.col("_n") > copies)
               .select(KEY).distinct())
    same = Window.partitionBy(KEY, "PromptID", "CommentID").orderBy("CommentID")
    repaired = (of_courses(stored, doubled).withColumn("_nth", F.row_number().over(same))
                .join(rubric_copies(rubrics), "PromptID", "left")
                .where(F.col("CommentID").isNull() | (F.col("_nth") <= copies)).select(*EXTRACT_COLUMNS))
    overwrite_slices(materialize(repaired, "repaired-slices"), table)


def slice_files(spark: SparkSession, table: str) -> DataFrame:
    """(CourseID, data_rows, bytes, files) of every course with rows. Only the files' row counts are read."""
    file = F.col("_metadata")
    per_file = (spark.table(table).select(KEY, file["file_path"].alias("path"), file["file_size"].alias("size"))
                .groupBy(KEY, "path", "size").agg(F.count(F.lit(1)).alias("n")))
    return per_file.groupBy(KEY).agg(F.sum("n").alias("data_rows"), F.sum("size").alias("bytes"), F.count("path").alias("files"))


def _merge(spark: SparkSession, table: str, courses: list[tuple[int, int]]) -> None:
    """Write the rows of ``courses`` (id, number of files) to a new folder and point their partitions there."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{location}/_merged-{uuid.uuid4().hex}"
    stored = spark.table(table)
    wanted = spark.createDataFrame(courses, f"{KEY} BIGINT, _files INT")
    rows = (stored.where(F.col(KEY).isin([course for course, _ in courses])).join(wanted, KEY)
            .withColumn("_file", F.pmod(F.xxhash64(*stored.columns), "_files")))
    # One task writes all rows of a file, and may write several files.
    with _on_all_cores(spark):
        (rows.repartition(KEY, "_file").select(*stored.columns)
         .write.option("maxRecordsPerFile", 0).partitionBy(KEY).parquet(folder))
    for course, _ in courses:
        spark.sql(f"ALTER TABLE {table} PARTITION ({KEY} = {course}) SET LOCATION '{folder}/{KEY}={course}'")


def compact_slices(spark: SparkSession, table: str) -> DataFrame:
    """Merge the small files that many appends left, course by course; returns :func:`slice_files` afterwards.

    Courses that have few files for their size are not written, so a second run writes nothing. Readers see the old
    files of a course or the merged ones, never both: its partition changes over in one step of the catalog, once all merged files are
    complete. A run that stops before leaves the course as it was, and the next one merges it. Nothing else may write to the table
    meanwhile. The old files stay on disk for readers that have begun with them, in folders that the table no longer names;
    remove these when no such reader is left.
    """
    while True:
        small = (slice_files(spark, table).where(F.col(KEY).isNotNull() & (F.col("files") > 1 + F.floor(F.col("bytes") / SMALLEST_FILE)))
                 .select(KEY, (1 + F.floor(F.col("bytes") / MERGED_FILE)).cast("int")).collect())
        if not small:
            return slice_files(spark, table)
        for at in range(0, len(small), MERGED_AT_ONCE):
            _merge(spark, table, [tuple(row) for row in small[at:at + MERGED_AT_ONCE]])
