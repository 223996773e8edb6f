"""Typed access to the source tables.

Every source is read with its declared columns and types (``schemas.SOURCE_DDL``):
columns are selected by name and cast, so a copy with extra columns, a BOOLEAN flag
or INT ids reads the same. A missing required column, or a value that does not
cast, fails the job instead of silently turning into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType

from peerlake.functions.time import ntz
from peerlake.sources.schemas import (
    COMMENT_CODES_DDL, REQUIRED_COLUMNS, SOURCE_DDL, struct,
)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds an uncastable type."""


def _typed_column(df: DataFrame, name: str, target: DataType) -> Column:
    source = df.schema[name].dataType
    column = F.col(name)
    if isinstance(source, BooleanType) and target.typeName() == "integer":
        # A 0/1 flag stored as BOOLEAN reads as 0/1.
        return column.cast("int").alias(name)
    if source == target:
        return column
    if not _castable(source, target):
        raise SchemaMismatch(f"column {name}: cannot read {source.simpleString()} "
                             f"as {target.simpleString()}")
    # try_cast would hide bad values as NULL; a strict cast fails the job instead.
    return column.cast(target).alias(name)


_NUMERIC = {"byte", "short", "integer", "long", "decimal", "float", "double"}


def _castable(source: DataType, target: DataType) -> bool:
    s, t = source.typeName(), target.typeName()
    if t in ("long", "integer"):
        return s in _NUMERIC or s in ("string", "boolean")
    if t == "string":
        return s in _NUMERIC or s in ("string", "boolean", "date", "timestamp", "timestamp_ntz")
    if t in ("timestamp_ntz", "timestamp"):
        return s in ("timestamp", "timestamp_ntz", "date", "string")
    if t == "boolean":
        return s in ("boolean", "integer", "long", "string")
    return s == t


def enforce_schema(df: DataFrame, ddl: str, required: tuple[str, ...] | None = None,
                   table: str = "table") -> DataFrame:
    """Select and cast ``df`` to the DDL; optional columns absent from ``df`` become NULL."""
    schema: StructType = struct(ddl)
    required = tuple(required if required is not None else schema.fieldNames())
    present = {f.name for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    columns = []
    for f in schema.fields:
        if f.name in present:
            try:
                columns.append(_typed_column(df, f.name, f.dataType))
            except SchemaMismatch as exc:
                raise SchemaMismatch(f"{table}: {exc}") from None
        else:
            columns.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*columns)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet source table ``<root>/<name>.parquet`` with its declared schema."""
    ddl = SOURCE_DDL.get(name) or {"comment_codes": COMMENT_CODES_DDL}[name]
    raw = spark.read.parquet(table_path(root, name))
    return enforce_schema(raw, ddl, REQUIRED_COLUMNS.get(name), table=name)


@dataclass
class SourceTables:
    """The eight source tables of the extract (plus optional hand-coded labels).

    Build it from a folder of Parquet files with :meth:`from_parquet`, or from
    DataFrames obtained elsewhere (JDBC, a catalog) with :meth:`from_frames`.
    """

    courses: DataFrame
    assignments: DataFrame
    students: DataFrame
    submissions: DataFrame
    reviews: DataFrame
    comments: DataFrame
    criteria: DataFrame
    rubrics: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)

    NAMES = {
        "courses": "canvas_courses",
        "assignments": "canvas_assignments",
        "students": "canvas_students",
        "submissions": "canvas_submissions",
        "reviews": "peer_reviews",
        "comments": "peer_review_comments",
        "criteria": "criteria",
        "rubrics": "rubrics",
    }

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "SourceTables":
        return cls(**{attr: read_table(spark, root, name) for attr, name in cls.NAMES.items()})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "SourceTables":
        """Build from DataFrames keyed by source table name, enforcing declared schemas."""
        return cls(**{
            attr: enforce_schema(frames[name], SOURCE_DDL[name], REQUIRED_COLUMNS[name], name)
            for attr, name in cls.NAMES.items()
        })

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, attr) for attr, name in self.NAMES.items()}

    def with_comments(self, comments: DataFrame) -> "SourceTables":
        """The same tables with another comment DataFrame (a time cut, a stream batch)."""
        return SourceTables(self.courses, self.assignments, self.students, self.submissions,
                            self.reviews, comments, self.criteria, self.rubrics, self.extra)

    def comments_as_of(self, cutoff) -> "SourceTables":
        """The tables as a run at ``cutoff`` saw them: only comments made by then."""
        t = F.col("commented_at_utc")
        return self.with_comments(self.comments.where(t.isNotNull() & (t <= ntz(cutoff))))
