"""A research table without students' names and ids, for sharing outside the team."""

from __future__ import annotations

import hmac
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.shipping import ship_by_value
from peerlake.operators.extract import review_extract
from peerlake.sources.tables import SourceTables

ship_by_value(__name__)

LEAST_SECRET_BYTES = 16


def pseudonym(secret: bytes):
    """A function of an id column: its keyed digest (HMAC-SHA256, hex).

    The secret travels inside the task's function, never as a literal, so that no plan or event log shows it.
    """
    if len(secret) < LEAST_SECRET_BYTES:
        raise ValueError(f"the secret needs at least {LEAST_SECRET_BYTES} bytes, or it can be guessed")

    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(secret, str(int(i)).encode(), "sha256").hex(), na_action="ignore")

    return keyed


def pseudonymized_extract(tables: SourceTables, course_ids: DataFrame, secret: bytes) -> DataFrame:
    """The research table with AuthorKey and ReviewerKey in place of students' names and ids.

    The keys replace the names in the student table, one digest per student, before anything is joined. A
    key depends on the student's id and the secret alone; it is NULL where the student is unknown. Names
    that stand inside comment text stay.
    """
    keyed = tables.students.select("id", pseudonym(secret)("id").alias("sortable_name"))
    rows = review_extract(replace(tables, students=keyed), course_ids)
    return rows.select("Course", "CourseID", "Prompt", "PromptID", F.col("Author").alias("AuthorKey"),
                       F.col("Reviewer").alias("ReviewerKey"), "Criterion", "CriterionID", "Comment", "CommentID",
                       "CommentTimeUTC")
