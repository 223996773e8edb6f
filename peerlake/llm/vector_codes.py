"""Vector compression by product quantisation, with memoised grid cells.

A vector is cut into parts, and each part is replaced by the number of the nearest entry of its
codebook. Space is divided into coarse cells. For the cell of a part, those entries are remembered that
can be nearest somewhere in it: an entry whose least distance to the cell exceeds another's greatest
distance never is. Only the remembered entries are compared exactly. Codebooks are fitted by rounds
of assignment and averaging over all vectors, in integers, so results do not depend on their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.session import Workspace

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 65_536
#: Cells that a task remembers for one part; then it starts anew.
CELLS = 1 << 16
MIXERS = np.random.default_rng(5).integers(1, 1 << 62, 4096, np.int64) * 2 + 1


class Codebook:
    """The entries of one part (an array of entries x components) and the cells seen so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Wider cells are met more often, narrower ones rule out more entries: with 8 components, half of them at this width.
        self.shift = max(round(np.log2(max(0.75 * entries.std(), 1))), 0)
        self.forget()

    def forget(self) -> None:
        self.keys, self.cells = np.zeros(0, np.int64), np.zeros((0, self.entries.shape[1]), np.int64)
        self.near = np.zeros((0, len(self.entries)), bool)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to a point in it."""
        low = cells << self.shift
        high = low + (1 << self.shift) - 1
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        most = np.zeros_like(least)
        for k, entry in enumerate(self.entries):
            least[:, k] = (np.maximum(np.maximum(low - entry, entry - high), 0) ** 2).sum(axis=1)
            most[:, k] = (np.maximum(np.abs(entry - low), np.abs(entry - high)) ** 2).sum(axis=1)
        return least <= most.min(axis=1, keepdims=True)

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """For each row of ``x``, the entries to compare it with."""
        cells = x >> self.shift
        keys = (cells * MIXERS[:cells.shape[1]]).sum(axis=1)
        fresh, first = np.unique(keys, return_index=True)
        new = first[~np.isin(fresh, self.keys)]
        if len(new):
            if len(self.keys) + len(new) > CELLS:
                self.forget()
                new = first
            keys_now = np.concatenate([self.keys, keys[new]])
            order = np.argsort(keys_now)
            self.keys = keys_now[order]
            self.near = np.concatenate([self.near, self.undominated(cells[new])])[order]
            self.cells = np.concatenate([self.cells, cells[new]])[order]
        at = np.searchsorted(self.keys, keys)
        # Another cell may have the same key: such rows are compared with all entries.
        return self.near[at] | (self.cells[at] != cells).any(axis=1, keepdims=True)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, the lower number in a tie, and its squared distance."""
        near = self.candidates(x)
        best, code = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(near[:, k])
            distance = ((x[rows] - entry) ** 2).sum(axis=1)
            closer = distance < best[rows]
            best[rows[closer]], code[rows[closer]] = distance[closer], k
        return code, best


def parts_of(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as an array of parts x vectors x components, filled up with zeros if they do not divide evenly."""
    x = vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    return x.reshape(len(x), parts, -1).transpose(1, 0, 2)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the rounded-down mean of the parts nearest to it."""
    count, size, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, totals = [Codebook(b) for b in books], np.zeros((count, size, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, x in enumerate(parts_of(batch.column(0), count)):
                    code, _ = codebooks[part].nearest(x)
                    for k in range(size):
                        own = x[code == k]
                        totals[part, k] += np.append(own.sum(axis=0), len(own))
        at = np.arange(count * size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.reshape(len(at), -1).tolist(), pa.list_(pa.int64()))], ["entry", "sums"])

    found = vectors.select("x").mapInArrow(sums, "entry bigint, sums array<bigint>").groupBy("entry").agg(
        *[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width + 1)])
    after = books.reshape(count * size, width).copy()
    for row in found.collect():
        *total, n = row[1:]
        if n:
            after[row.entry] = [t // n for t in total]
    return after.reshape(books.shape)


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Return the codes and the codebooks (parts x entries x components) of ``vectors`` (vec_id, embedding, label).

    Codes have a row per vector: vec_id, label, code (two hex digits a part) and error, its squared distance
    from what the code stands for, in units of 1 / SCALE. Rows without a vector are left out, and so are vectors with a NULL or
    non-finite component or of another length than the one with the smallest vec_id. The first codebooks are the parts of the
    vectors with the smallest vec_ids; if there are fewer vectors than entries, codebooks are as short. An empty table gives an
    empty result and codebooks without entries.
    """
    work = Workspace(vectors.sparkSession, "vector-codes")
    x = F.col("embedding")
    # A comparison with NULL is unknown, so a vector with such a component is not kept either.
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(float(LARGEST))), F.lit(-float(LARGEST))) * SCALE).cast("int"))
    kept = work.store(vectors.where(finite & (F.size(x) > 0)).select("vec_id", "label", whole.alias("x")), "integers")
    order = [F.col("vec_id").asc_nulls_last(), F.col("x")]
    lead = kept.orderBy(*order).first()
    if lead is None:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    kept = kept.where(F.size("x") == len(lead.x))
    books = parts_of(pa.array([r.x for r in kept.orderBy(*order).limit(entries).select("x").collect()]), parts)
    for _ in range(rounds):
        books = refined(kept, books)
    codebooks = [Codebook(b) for b in books]

    def encode(batch: pa.Array) -> pa.Array:
        if not len(batch):
            return pa.array([], pa.struct([("code", pa.string()), ("error", pa.int64())]))
        found = [book.nearest(part) for book, part in zip(codebooks, parts_of(batch, parts))]
        codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(e for _, e in found))], ["code", "error"])

    coded = kept.withColumn("coded", F.arrow_udf(encode, "struct<code:string,error:bigint>")("x"))
    return work.store(coded.select("vec_id", "label", "coded.code", "coded.error"), "codes"), books


def code_report(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, code, error, label_error, codebooks_sha256): besides each vector's code, the error of all
    vectors with its label (NULL is a label too) and a digest of the codebooks."""
    codes, books = compressed(vectors)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, codes["label"].eqNullSafe(by_label["of_label"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
