"""Stage typed copies of the source tables for the extract to run against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlake.sources.schemas import SOURCE_DDL, struct
from peerlake.sources.tables import enforce_schema, table_path


def stage_sources(spark: SparkSession, source_dir: str, staging_dir: str,
                  names=tuple(SOURCE_DDL)) -> DataFrame:
    """Read every source with its declared schema and write one staged Parquet table
    per source under ``staging_dir``.

    All schemas are checked before anything is written, so a missing column or an
    uncastable type fails the job with no staged output. Values are cast strictly:
    a value that does not fit its declared type fails the write rather than turning
    into NULL. Returns table_name, rows_read, rows_staged.
    """
    typed = {name: enforce_schema(spark.read.parquet(table_path(source_dir, name)),
                                  SOURCE_DDL[name], tuple(struct(SOURCE_DDL[name]).names), name)
             for name in names}
    results = []
    for name, df in typed.items():
        target = f"{staging_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        read = spark.read.parquet(table_path(source_dir, name)).count()
        staged = spark.read.parquet(target).count()
        results.append((name, read, staged))
    return spark.createDataFrame(results, "table_name STRING, rows_read BIGINT, rows_staged BIGINT")
