"""The stored ledger as numbered, immutable snapshots.

Each write creates ``<root>/v<NNNNNNNN>/`` with Spark's committer, which writes the
``_SUCCESS`` marker last; readers take the highest version that has the marker.
So a reader sees the old ledger or the new one, never a partial write, and reading
the old ledger while the new one is written is safe. Old snapshots stay readable.
A single writer per ledger is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlake.sinks import fs
from peerlake.sources.schemas import LEDGER_COLUMNS, LEDGER_DDL, struct
from peerlake.sources.tables import enforce_schema

_PREFIX = "v"


def _versions(spark: SparkSession, root: str) -> list[int]:
    names = [n for n in fs.list_dirs(spark, root) if n.startswith(_PREFIX) and n[1:].isdigit()]
    found = sorted(int(n[1:]) for n in names if fs.exists(spark, f"{root}/{n}/_SUCCESS"))
    if len(names) > 1 and not found:
        raise ValueError(f"no ledger snapshot under {root} has a _SUCCESS marker; the ledger needs them switched on")
    return found


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], struct(LEDGER_DDL))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The latest published snapshot; a missing ledger reads as empty."""
    versions = _versions(spark, root)
    if not versions:
        return empty_ledger(spark)
    path = f"{root}/{_PREFIX}{versions[-1]:08d}"
    return spark.read.schema(struct(LEDGER_DDL)).parquet(path)


def read_ledger_file(spark: SparkSession, path: str) -> DataFrame:
    """A ledger kept as a plain Parquet table (one file or folder); missing means empty."""
    if not fs.exists(spark, path):
        return empty_ledger(spark)
    return enforce_schema(spark.read.parquet(path), LEDGER_DDL, table="ledger")


def write_ledger(ledger: DataFrame, root: str) -> str:
    """Publish ``ledger`` as the next snapshot and return its path.

    The ledger holds one row per listed course, so it is written as one file.
    """
    spark = ledger.sparkSession
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root}/{_PREFIX}{nxt:08d}"
    # A version folder left without _SUCCESS by a crashed writer is replaced.
    ledger.select(*LEDGER_COLUMNS).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def seed_ledger(ledger: DataFrame, root: str) -> str:
    """Store an existing ledger (e.g. one migrated from a warehouse) as a snapshot."""
    return write_ledger(enforce_schema(ledger, LEDGER_DDL, table="ledger"), root)
