"""Mixing sources to target weights along a low-discrepancy schedule.

Every source is a shuffled stream of words, cut into blocks of equal length. Slots of the
mix take golden-ratio points, which the cumulative target shares map to sources; the r-th
slot of a source receives its r-th block. A stream that ends starts again.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.llm.tables import WORD, running_start, text_key
from peerlake.session import Workspace

#: Words of a block in a large mix. A small one has shorter blocks, so that it still has about SLOTS of them.
BLOCK_WORDS, LEAST_BLOCK, SLOTS = 2048, 64, 16_384
GOLDEN = 0.6180339887498949
CELLS = 4096
FIRST_OF_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]")
SLOTS_PER_PART = 1 << 16


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_key(column):
    """A key that is never NULL, so that rows without a source form a source too."""
    return F.when(column.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), column.cast("string")))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources ``weights`` in turn, in code-point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                     (place % len(weights) + 1).cast("int")))


def share_out(sources: DataFrame, share: float, limit: float) -> DataFrame:
    """Add ``target`` to sources (key, source_size, weight): ``share`` of all words divided by
    weight, where what exceeds ``limit`` times a source's size goes to the others by weight.

    Each round fixes the sources at their limit and raises the level of the others; only
    two sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(limit))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        at_cap = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(F.sum(F.when(at_cap, cap).otherwise(0.0)), F.sum(F.when(at_cap, 0.0).otherwise(F.col("weight"))),
                          F.count(F.when(at_cap, 1))).first()
        if row[2] == full or not row[1]:
            break
        full, level = row[2], (total - row[0]) / row[1]
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def slot_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """Return (key, rank, slot): the slots of each source, ranked in the order of the mix."""
    spark = sources.sparkSession
    ahead = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("target").over(Window.partitionBy())
    lines = (sources.where("target > 0")
             .select("key", (F.coalesce(F.sum("target").over(ahead), F.lit(0.0)) / total).alias("low"),
                     (F.col("target") / total).alias("width"))
             .withColumn("high", F.col("low") + F.col("width"))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    # The product is taken in two parts, so that late slots keep enough digits.
    high, low = F.shiftright("slot", 20), F.col("slot").bitwiseAND((1 << 20) - 1)
    step = GOLDEN * (1 << 20) % 1
    point = (high * F.lit(step) + low * F.lit(GOLDEN)) % 1.0
    points = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    dealt = (points.join(lines, "cell").where("point >= low and point < high")
             .select("key", "slot", F.floor(F.col("slot") / SLOTS_PER_PART).alias("part"), F.lit(1).alias("one")))
    return running_start(dealt, "key", "part", ["slot"], "one", "rank").select("key", "rank", "slot")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: float = 2.0,
                block_words: int | None = None, parts: int = 1024) -> DataFrame:
    """Return the mix: (doc_id, text_key, size, source, source_size, target, row, slot, first_word, n_words), one
    row per document and block of its words. Blocks without a slot have NULL there and give no words.

    A source gives a block for each slot that the schedule has for it, up to its target, where its last block is cut. As
    its share of the slots is near its share of the mix, and the schedule is a little longer than the mix, it comes
    within a few blocks of its target. NULL texts have size 0; NULL is a source of its own.
    ``row`` tells rows with equal ids apart. Documents are shuffled by a hash of their id, so reruns
    give the same mix; a large source is spread over ``parts`` sorted parts.
    """
    work = Workspace(docs.sparkSession, "mix")
    rows = docs.select("doc_id", text_key(docs["text"]).alias("text_key"), docs["source"].cast("string").alias("source"),
                       word_count().alias("size"))
    rows = work.store(rows.withColumn("key", source_key(F.col("source"))), "sizes")
    sources = rows.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    sources = work.store(cycled_weights(sources, weights), "sources")
    sources = work.store(share_out(sources, share, limit), "targets")
    total = int(sources.agg(F.sum("target")).first()[0] or 0)
    block_words = block_words or min(max(total // SLOTS, LEAST_BLOCK), BLOCK_WORDS)
    slots = total // block_words + 1
    schedule = slot_schedule(sources, slots + slots // 64 + 64)
    order = F.xxhash64("doc_id", F.lit("mix"))
    rows = rows.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(parts)))
    rows = running_start(rows, "key", "part", ["order", "doc_id", "size"], "size", "start")
    number = F.row_number().over(Window.partitionBy("key", "part").orderBy("order", "doc_id", "size"))
    rows = (rows.withColumn("row", F.concat_ws("/", "key", "part", number))
            .join(sources.select("key", "source_size", "target"), "key"))
    rounds = F.when(F.col("size") > 0, F.expr("sequence(0, cast(ceil(target / source_size) as int))"))
    span = rows.withColumn("round", F.explode_outer(rounds)).select(
        "*", (F.col("start") + F.col("round") * F.col("source_size")).alias("low"))
    span = span.withColumn("high", F.least(F.col("low") + F.col("size"), F.round("target").cast("long")))
    blocks = F.expr(f"case when high > low then sequence(low div {block_words}, (high - 1) div {block_words}) end")
    pieces = span.withColumn("rank", F.explode_outer(blocks)).select(
        "*", F.greatest("low", F.col("rank") * block_words).alias("from"),
        F.least("high", (F.col("rank") + 1) * block_words).alias("to"))
    return pieces.join(schedule, ["key", "rank"], "left").select(
        "doc_id", "text_key", "size", "source", "source_size", "target", "row",
        "slot", (F.col("from") - F.col("low")).alias("first_word"),
        F.when(F.col("slot").isNotNull(), F.col("to") - F.col("from")).otherwise(F.lit(0)).alias("n_words"))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Return one row per document: how many of its words the mix takes, repeats counted."""
    return (mix_sources(docs, **options).groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.sum("n_words").alias("taken")).drop("row"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """Return the mix as rows (slot, doc_id, source, first_word, n_words, text), where ``text`` holds the
    words a document gives to a block, with the white space between them.

    Training reads the rows in the order of ``slot``. Rows that agree in id and text are one document.
    """
    docs = docs.select("doc_id", "source", "text", text_key(docs["text"]).alias("text_key")).dropDuplicates(["doc_id", "text_key"])
    pieces = mix_sources(docs, **options).where("slot is not null")
    pieces = pieces.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("slot", "first_word", "n_words")).alias("pieces"))
    pieces = pieces.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "pieces")

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        found = []
        for text, parts in zip(texts.to_pylist(), pieces.to_pylist()):
            starts = [m.start() for m in FIRST_OF_WORD.finditer(text)] + [len(text)]
            found.append([text[starts[p["first_word"]]:starts[p["first_word"] + p["n_words"]]].rstrip(" \t\n\v\f\r") for p in parts])
        return pa.array(found, pa.list_(pa.string()))

    same = docs["doc_id"].eqNullSafe(pieces["_id"]) & (docs["text_key"] == pieces["_key"])
    cuts = F.arrays_zip("pieces", cut("text", "pieces").alias("text"))
    return (docs.join(pieces, same).select("doc_id", "source", F.explode(cuts).alias("x"))
            .select("x.pieces.slot", "doc_id", "source", "x.pieces.first_word", "x.pieces.n_words", "x.text"))
