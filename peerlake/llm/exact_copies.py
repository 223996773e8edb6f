"""Exact deduplication by distributed most-significant-byte-first partitioning.

Texts are split by their length and first bytes; groups that still hold several rows are
split again by the bytes that follow, until a group has one row or its texts have ended.
Rows that end together hold equal texts: bytes are compared, never digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.tables import fold_ascii, text_key, without
from peerlake.session import Workspace

FIRST_BYTES = 64
WIDENING = 16


def exact_copies(docs: DataFrame, carry: Sequence[str] = ("doc_id",), work: Workspace | None = None) -> DataFrame:
    """Return one row per row of ``docs``: ``doc`` (a struct of the ``carry`` columns),
    ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Of equal
    texts the row with the largest ``doc_id`` stays (NULL ids come last; of rows that
    repeat an id, one stays). Each round compares more bytes than all before, so the
    number of rounds grows with the logarithm of the longest text, and only rows that
    still have a partner take part. An empty table gives an empty result. The tables it reads from are in ``work``.
    """
    work = work or Workspace(docs.sparkSession, "exact-copies")
    whole = F.struct(*[docs[c] for c in dict.fromkeys([*carry, "text"])])
    text = fold_ascii(docs["text"]).cast("binary")
    rows = docs.select(whole.alias("whole"), docs["doc_id"].alias("id"), F.octet_length(text).alias("size"),
                       F.substring(text, 1, FIRST_BYTES).alias("head"))
    # What is grouped by a key is stored before it is joined by that key: Spark splits a hot key's rows over many
    # tasks only if both sides of a join are shuffled for the join alone.
    repeated = work.store(rows.groupBy("size", "head").count().where("count > 1")
                          .select("size", "head", F.lit(True).alias("open")), "repeated")
    # The text crosses the shuffle once; what is compared of it is cut off afterwards.
    rest = F.substring(fold_ascii(F.col("whole.text")).cast("binary"), F.lit(FIRST_BYTES + 1), F.col("size"))
    # Texts are shuffled whatever the number of repeated heads, which has no bound that would allow a broadcast.
    first = work.store(
        rows.join(repeated.hint("merge"), ["size", "head"], "left").select(
            F.struct(*[F.col("whole").getField(c).alias(c) for c in carry]).alias("doc"), "id", F.monotonically_increasing_id().alias("row"), "size",
            F.when(F.col("open"), F.col("head")).alias("path"),
            F.when(F.col("open"), rest).alias("rest")),
        "first")
    state = first.where("rest is not null").select("row", "id", "size", "path", "rest")
    ended, width, step = [], FIRST_BYTES * WIDENING, 0
    while not state.isEmpty():
        state = state.select("row", "id", "size", "path", F.substring("rest", 1, width).alias("digit"),
                             F.expr(f"substring(rest, {width + 1})").alias("rest"))
        nodes = work.store(state.groupBy("size", "path", "digit").agg(F.min("row").alias("node"), F.count("*").alias("n")), f"nodes-{step}")
        more = (F.col("n") > 1) & (F.octet_length("rest") > 0)
        split = work.store(
            state.join(nodes, ["size", "path", "digit"]).select(
                "row", "id", "size", "node", "n", F.when(more, F.col("rest")).alias("rest")),
            f"split-{step}")
        ended.append(split.where("rest is null and n > 1").select("row", "id", "node", "n"))
        state = (split.where("rest is not null")
                 .select("row", "id", "size", F.col("node").cast("string").cast("binary").alias("path"), "rest"))
        width, step = width * WIDENING, step + 1
    if not ended:
        return first.select("doc", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                            F.lit(True).alias("kept"))
    copies = ended[0]
    for more_copies in ended[1:]:
        copies = copies.unionByName(more_copies)
    stays = work.store(copies.groupBy("node").agg(F.max(F.struct("id", "row")).alias("stay")), "stays")
    verdict = copies.join(stays, "node").select("row", "n", "stay")
    return first.join(verdict, "row", "left").select(
        "doc", F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("stay.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("stay.row") == F.col("row"))).alias("kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged.

    Only the ids of texts with copies are left on disk; texts are read from ``docs`` again.
    """
    work = Workspace(docs.sparkSession, "exact-copies")
    keyed = docs.select("doc_id", "text", text_key(docs["text"]).alias("text_key"))
    marked = exact_copies(keyed, ["doc_id", "text_key"], work)
    copied = (Workspace(docs.sparkSession, "copied-texts").store(
        marked.groupBy("doc.doc_id", "doc.text_key").agg(F.max("kept").alias("stays"), F.count("*").alias("n"))
        .where("not stays or n > 1"), "ids"))
    work.clear()
    # Rows that repeat both id and text share one verdict; one of them stays.
    repeated = copied.where("stays").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    key = text_key(docs["text"])
    one_each = (docs.withColumn("_text_key", key).join(repeated, docs["doc_id"].eqNullSafe(repeated["_id"]) & (key == repeated["_key"]), "left_semi")
                .dropDuplicates(["doc_id", "_text_key"]).drop("_text_key"))
    return without(docs, copied).unionByName(one_each)
