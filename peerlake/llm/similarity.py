"""Jaccard join on word shingles with Bayesian candidate pruning.

Texts that agree in a band of MinHash values meet in a bucket. Their signatures are compared a part
at a time, and a pair is dropped as soon as the posterior probability that it reaches the threshold
falls below a tolerance. What remains is verified on all shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from peerlake.llm.tables import text_key, without
from peerlake.operators.graph import connected_components
from peerlake.session import Workspace

SHINGLE, THRESHOLD, TOLERANCE = 5, 0.8, 1e-4
#: 16 bands of 4 values and the pruning together find a pair at the threshold with a probability of 0.9992.
BANDS, ROWS = 16, 4
HASHES = BANDS * ROWS
#: Texts of a bucket that one task compares with as many others; larger buckets are cut into blocks.
BLOCK = 1024

_RANDOM = np.random.default_rng(11)
FACTORS = _RANDOM.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = pa.struct([("set_key", pa.binary()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary()), ("shingles", pa.binary())])
SKETCH_DDL = "struct<set_key:binary,bands:array<bigint>,signature:binary,shingles:binary>"


def fewest_matches() -> dict[int, int]:
    """For 16, 32, 48 and 64 compared values: the matches from which on a pair may still reach the
    threshold. With m of n matching and a uniform prior, similarity is distributed as Beta(m + 1, n - m + 1)."""
    x = (np.arange(20_000) + 0.5) / 20_000
    fewest = {}
    for n in range(16, HASHES + 1, 16):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(log - log.max())
            if density[x >= THRESHOLD].sum() >= TOLERANCE * density.sum():
                fewest[n] = m
                break
    return fewest


FEWEST = fewest_matches()


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of SHINGLE words; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(ids) - SHINGLE + 1, 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(ids))):
        total = (total ^ ids[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return np.unique(total)


def sketch(text: bytes | None) -> dict:
    hashes = shingle_hashes(text)
    if not len(hashes):
        return {"set_key": None, "bands": [], "signature": None, "shingles": None}
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at:at + 8192]
        for k in range(HASHES):
            low[k] = min(low[k], (part * FACTORS[k]).min())
    signature = (low >> np.uint64(32)).astype(np.uint32)
    bands = [xxh3_64_intdigest(signature[b * ROWS:(b + 1) * ROWS].tobytes(), b) - (1 << 63) for b in range(BANDS)]
    return {"set_key": xxh3_128_digest(hashes.tobytes()), "bands": bands, "signature": signature.tobytes(),
            "shingles": np.unique((hashes >> np.uint64(32)).astype(np.uint32)).tobytes()}


def compare(table: pa.Table) -> pa.Table:
    """Links within one bucket, or between two blocks of it. Returns for each text that has any: its
    number of links and the smallest text it is connected with here.

    A pair belongs to the first band in which it agrees, so no link is counted twice.
    """
    rows = table.column("row").to_numpy()
    order = np.argsort(rows, kind="stable")
    rows, side = rows[order], table.column("side").to_numpy()[order]
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)[order]
    texts = table.column("shingles").to_pylist()
    sets = [np.frombuffer(texts[i], np.uint32) for i in order]
    band, apart = table.column("band")[0].as_py(), table.column("low")[0].as_py() != table.column("high")[0].as_py()
    links, root = np.zeros(len(rows), np.int64), list(range(len(rows)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(rows) - 1):
        others = np.arange(i + 1, len(rows))
        if apart:
            others = others[side[others] != side[i]]
        for n in range(16, HASHES + 1, 16):
            same = (signatures[others, :n] == signatures[i, :n]).sum(axis=1)
            others = others[same >= FEWEST[n]]
        if not len(others):
            continue
        agree = (signatures[others] == signatures[i]).reshape(-1, BANDS, ROWS).all(axis=2)
        others = others[agree.argmax(axis=1) == band]
        if not len(others):
            continue
        sizes = np.array([len(sets[j]) for j in others])
        found = np.isin(np.concatenate([sets[j] for j in others]), sets[i], kind="sort")
        common = np.add.reduceat(found, np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)
        for j in others[common >= THRESHOLD * (sizes + len(sets[i]) - common)]:
            links[i] += 1
            links[j] += 1
            a, b = top(i), top(int(j))
            root[max(a, b)] = min(a, b)
    linked = np.flatnonzero(links)
    return pa.table({"row": rows[linked], "links": links[linked], "near": rows[[top(int(i)) for i in linked]] if len(linked) else rows[:0]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text_key, class, class_id, n_links, copy_of), one row per row of ``docs``.

    Texts are sets of five-word shingles, words being split at ASCII white space with A-Z lower-cased; a
    text of one to four words is one shingle. Texts with equal sets are copies of ``copy_of``, the smallest
    doc_id among them. ``n_links`` counts the other sets with a Jaccard similarity of 0.8 or more.
    ``class`` numbers the groups of texts that such links connect; ``class_id`` is their smallest doc_id. NULL and empty texts are
    like nothing else and form classes of their own.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    make = F.arrow_udf(lambda t: pa.array([sketch(x) for x in t.cast(pa.binary()).to_pylist()], SKETCH), SKETCH_DDL)
    texts = work.store(docs.select("doc_id", text_key(docs["text"]).alias("text_key"), make("text").alias("x"))
                       .select("doc_id", "text_key", F.monotonically_increasing_id().alias("row"), "x.*"), "sketches")
    alone = F.coalesce("set_key", F.col("row").cast("string").cast("binary"))
    firsts = texts.groupBy(alone.alias("set")).agg(F.min(F.struct("doc_id", "row")).alias("first"))
    members = work.store(texts.select("doc_id", "text_key", alone.alias("set")).join(firsts, "set")
                         .select("doc_id", "text_key", F.col("first.row").alias("set_row"), F.col("first.doc_id").alias("copy_of")), "members")
    sets = members.select(F.col("set_row").alias("row")).distinct()
    placed = work.store(texts.select("row", F.posexplode("bands").alias("band", "bucket")).join(sets, "row", "left_semi"), "placed")
    full = placed.groupBy("band", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = (placed.join(full, ["band", "bucket"])
             .withColumn("side", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("row", "band", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))
    groups = dealt.join(texts.select("row", "signature", "shingles"), "row").groupBy("band", "bucket", "low", "high")
    found = work.store(groups.applyInArrow(compare, "row bigint, links bigint, near bigint"), "links")
    labels = connected_components(found.select(F.col("row").alias("src"), F.col("near").alias("dst")).distinct())
    links = found.groupBy("row").agg(F.sum("links").alias("n_links")).join(labels.withColumnRenamed("node", "row"), "row")
    marked = (members.join(links.withColumnRenamed("row", "set_row"), "set_row", "left")
              .select("doc_id", "text_key", "copy_of", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component", "set_row").alias("class")))
    marked = work.store(marked, "marked")
    work.drop("sketches", "members", "placed", "links")
    names = marked.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return marked.join(names, "class").select("doc_id", "text_key", "class", "class_id", "n_links", "copy_of")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class stays, that of the smallest doc_id, with its columns unchanged.

    Rows that agree in id and text are one document and stay or go together.
    """
    work = Workspace(docs.sparkSession, "near-duplicates-dropped")
    found = work.store(near_duplicates(docs), "classes")
    stay = found.groupBy("class").agg(F.min(F.struct("doc_id", "text_key")).alias("stay"))
    others = found.join(stay, "class").where(~F.struct("doc_id", "text_key").eqNullSafe(F.col("stay")))
    return without(docs, others.select("doc_id", "text_key"))
