"""Session-level helpers: the shared scratch folder and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Without the setting a local session gets a fresh folder; on a cluster this raises,
    because each executor would write to a disk of its own.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="peerlake-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/peerlake/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage with an eager, reliable checkpoint in
    the shared checkpoint folder.

    Later actions -- and tasks re-run after a lost executor -- read the checkpointed
    rows, so the plan below, including any non-deterministic numbering, is
    evaluated exactly once. ``purpose`` only documents the call site.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Workspace:
    """The intermediate Parquet tables of one run, in the shared checkpoint folder.

    A stored table cuts lineage: tasks that run again after an executor is lost read
    it instead of computing it anew, and the planner takes its size from the files. The
    shuffle files of a step go once its table is written. The table that a result is
    read from stays for the reader.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_path(spark, purpose)

    def store(self, df: DataFrame, name: str, *by: str) -> DataFrame:
        """Write a table and read it back; steps that want some values of the columns ``by`` read only those rows."""
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.partitionBy(*by).parquet(f"{self.root}/{name}")
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables of this run that no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}".rstrip("/"))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def clear(self) -> None:
        """Remove all tables of this run, once nothing reads them."""
        self.drop("")
