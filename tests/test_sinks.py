"""Sinks: slice writes and removals, comment-id upsert, wiping, ledger snapshots."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from peerlake.operators import extract as ex
from peerlake.plans import jobs
from peerlake.session import materialize
from peerlake.sinks import data_table, ledger_store
from peerlake.sources.schemas import EXTRACT_DDL, struct
from tests.helpers import normalized, spark_rows


def _rows(df):
    return normalized(spark_rows(df.select(*ex.EXTRACT_COLUMNS)))


def _partitions(spark, table):
    return {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _files(spark, table, *without):
    return set(spark.table(table).where(~F.col("CourseID").isin(*without)).inputFiles())


def test_upsert_twice_changes_nothing(spark, sf0001, table_name):
    tables = jobs.load_tables(spark, sf0001)
    data_table.append_slices(ex.extract_as_of(tables, jobs.EARLIER_AS_OF), table_name)
    source = materialize(jobs.pinned_extract(tables))
    data_table.upsert_by_comment(source, table_name)
    once = _rows(data_table.read_data_table(spark, table_name))
    data_table.upsert_by_comment(source, table_name)
    assert _rows(data_table.read_data_table(spark, table_name)) == once
    # Every source row is present, with its rubric repeats.
    assert not (_rows(source) - once)


def test_removed_courses_have_no_partition_left(spark, sf0001, table_name):
    rows = materialize(ex.full_backfill_extract(jobs.load_tables(spark, sf0001)))
    data_table.append_slices(rows, table_name)
    held = _partitions(spark, table_name)
    assert held == {r[0] for r in rows.select("CourseID").distinct().collect()}
    gone = sorted(held)[:3]
    others = _files(spark, table_name, *gone)
    courses = spark.createDataFrame([(c,) for c in [*gone, 123456789, None]], "CourseID BIGINT")
    data_table.remove_slices(spark, table_name, courses)  # the last two have no partition
    assert _partitions(spark, table_name) == held - set(gone)
    assert _files(spark, table_name, -1) == others
    assert _rows(spark.table(table_name)) == _rows(rows.where(~F.col("CourseID").isin(*gone)))
    data_table.wipe(spark, table_name)
    assert data_table.read_data_table(spark, table_name).count() == 0
    assert data_table.read_data_table(spark, f"{table_name}_missing").count() == 0


def test_a_wiped_table_keeps_its_columns_and_no_partition(spark, table_name):
    rows = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (None, 30, "c")], "CourseID BIGINT, CommentID BIGINT, Comment STRING")
    data_table.append_slices(rows, table_name)
    columns = spark.table(table_name).schema
    data_table.wipe(spark, table_name)
    assert spark.table(table_name).schema == columns and spark.table(table_name).isEmpty()
    assert not [r[0] for r in spark.sql(f"SHOW PARTITIONS {table_name}").collect() if "__HIVE_DEFAULT" not in r[0]]
    data_table.append_slices(rows, table_name)
    assert normalized(spark_rows(spark.table(table_name))) == normalized(spark_rows(rows.select("CommentID", "Comment", "CourseID")))


def test_replacing_drops_emptied_courses_and_keeps_the_files_of_others(spark, sf0001, table_name):
    rows = materialize(ex.full_backfill_extract(jobs.load_tables(spark, sf0001)))
    data_table.append_slices(rows, table_name)
    held = sorted(_partitions(spark, table_name))
    changed, emptied = held[0], held[1:4]
    others = _files(spark, table_name, changed, *emptied)
    current = materialize(rows.where(F.col("CourseID") == changed).limit(1))
    courses = spark.createDataFrame([(c,) for c in [changed, *emptied]], "CourseID BIGINT")
    for _ in range(2):
        data_table.replace_slices(current, table_name, courses)
        assert _partitions(spark, table_name) == set(held) - set(emptied)
        assert _files(spark, table_name, changed) == others
        assert _rows(spark.table(table_name).where(F.col("CourseID") == changed)) == _rows(current)


def test_ledger_snapshots_publish_atomically(spark, sf0001, workdir):
    root = f"{workdir}/ledger"
    assert ledger_store.read_ledger(spark, root).count() == 0   # missing reads as empty
    first = ledger_store.seed_ledger(jobs.given_ledger(spark, sf0001), root)
    old = ledger_store.read_ledger(spark, root)
    old_rows = sorted(map(tuple, old.collect()))
    nxt = jobs.next_ledger_job(spark, sf0001)
    second = ledger_store.write_ledger(nxt, root)
    assert first != second
    assert sorted(map(tuple, ledger_store.read_ledger(spark, root).collect())) == \
        sorted(map(tuple, nxt.collect()))
    # The earlier snapshot is still there and unchanged.
    assert sorted(map(tuple, spark.read.parquet(first).collect())) == old_rows


def _contents(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_compaction_merges_small_files_and_changes_no_row(spark, sf0001, table_name):
    rows = materialize(ex.full_backfill_extract(jobs.load_tables(spark, sf0001)))
    whole = min(r[0] for r in rows.select("CourseID").distinct().collect())
    for part in range(4):
        data_table.append_slices(rows.where((F.col("CourseID") != whole) & (F.col("CommentID") % 4 == part)), table_name)
    data_table.append_slices(rows.where(F.col("CourseID") == whole).coalesce(1), table_name)
    files_of_whole = set(spark.table(table_name).where(F.col("CourseID") == whole).inputFiles())
    before = {r.CourseID: r for r in data_table.slice_files(spark, table_name).collect()}
    assert max(r.files for r in before.values()) == 4 and before[whole].files == 1
    reader = spark.table(table_name)
    reader.inputFiles()  # a reader that has begun: it has listed its files

    after = {r.CourseID: r for r in data_table.compact_slices(spark, table_name).collect()}
    assert {c: r.data_rows for c, r in after.items()} == {c: r.data_rows for c, r in before.items()}
    assert all(r.files == 1 and r.bytes > 0 for r in after.values())
    assert _rows(spark.table(table_name)) == _rows(reader) == _rows(rows)
    assert set(spark.table(table_name).where(F.col("CourseID") == whole).inputFiles()) == files_of_whole

    folder = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").where("col_name = 'Location'").first()["data_type"].removeprefix("file:")
    written = _contents(folder)
    data_table.compact_slices(spark, table_name)
    assert _contents(folder) == written
    # The merged table takes appends, replacements and removals as before.
    other = max(after)
    data_table.append_slices(rows.where(F.col("CourseID") == other), table_name)
    assert spark.table(table_name).where(F.col("CourseID") == other).count() == 2 * after[other].data_rows
    data_table.overwrite_slices(rows.where(F.col("CourseID") == other), table_name)
    assert _rows(spark.table(table_name)) == _rows(rows)
    data_table.remove_slices(spark, table_name, spark.createDataFrame([(other,)], "CourseID BIGINT"))
    assert _rows(spark.table(table_name)) == _rows(rows.where(F.col("CourseID") != other))


def test_a_compaction_that_stops_half_way_loses_nothing(spark, sf0001, table_name, monkeypatch):
    rows = materialize(ex.full_backfill_extract(jobs.load_tables(spark, sf0001)))
    for part in range(2):
        data_table.append_slices(rows.where(F.col("CommentID") % 2 == part), table_name)
    merge, merged = data_table._merge, []

    def stop_at_the_second(spark, table, courses):
        if merged:
            raise RuntimeError("stopped")
        merged.append(courses)
        merge(spark, table, courses)

    monkeypatch.setattr(data_table, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(data_table, "_merge", stop_at_the_second)
    with pytest.raises(RuntimeError):
        data_table.compact_slices(spark, table_name)
    assert _rows(spark.table(table_name)) == _rows(rows)
    monkeypatch.undo()
    assert data_table.compact_slices(spark, table_name).where("files > 1").isEmpty()
    assert _rows(spark.table(table_name)) == _rows(rows)


def _small_courses(spark, courses=64):
    """Twenty rows made up for each course."""
    row = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct(EXTRACT_DDL)])
    rows = spark.range(20 * courses).select(row.alias("r"), "id").select("r.*", "id")
    return (rows.withColumn("CourseID", F.col("id") % courses).withColumn("CommentID", F.col("id"))
            .withColumn("Comment", F.sha2(F.col("id").cast("string"), 512)).drop("id"))


def test_small_courses_are_written_by_several_tasks(spark, table_name):
    data_table.append_slices(_small_courses(spark), table_name)
    files = spark.table(table_name).select("CourseID", F.col("_metadata.file_name").alias("name")).distinct().collect()
    assert len(files) == 64  # one for each course
    assert len({f.name.split("-")[1] for f in files}) > 1


def test_rows_are_not_shuffled_to_find_those_of_some_courses(spark):
    rows = materialize(_small_courses(spark))
    courses = materialize(spark.range(3).select(F.col("id").alias("CourseID")))
    found = data_table.of_courses(rows, courses)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.groupBy("CourseID").count().orderBy("CourseID").collect() == [(0, 20), (1, 20), (2, 20)]
