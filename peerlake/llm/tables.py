"""Shared pieces of the corpus jobs: text folding, joining verdicts back, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; NULL becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_key(text: Column) -> Column:
    """Tells rows with one id but different texts apart when a verdict on a text is joined back."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text) is not in ``dropped`` (doc_id, text_key)."""
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")).distinct()
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (text_key(docs["text"]) == gone["_gone_key"])
    return docs.join(gone, same, "left_anti")


def running_start(rows: DataFrame, key: str, part: str, order: list, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of ``key`` that come before this one,
    in the order of ``part`` and, inside a part, of ``order``.

    Only a part is ever sorted in one task, so a key may hold any share of the rows; the
    sums of whole parts are added up in a table with one row per key and part.
    """
    ahead = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(key, part).agg(F.sum(amount).alias("_in_part"))
             .select(key, part, F.coalesce(F.sum("_in_part").over(ahead), F.lit(0)).alias("_ahead")))
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(parts, [key, part])
            .withColumn(name, F.col("_ahead") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_ahead"))
