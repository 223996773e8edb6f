"""Ranked lexical search over impact vectors in buckets of similar length.

A document is a vector with one coordinate for each term of the queries: what the term adds to the score
of a query that asks for it once. A query is a vector of its terms' weights, and a score is their product.
Vectors are sorted by length and searched in buckets. By the Cauchy-Schwarz inequality no document of a
bucket scores above the query's length times the bucket's greatest; a bucket that cannot reach the scores
found so far is skipped. Inside the others, the coordinates on the query's heaviest terms bound each
document's score. Those that remain are scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.session import Workspace

TOP = 20
#: Terms on which a document's score is bounded before it is worked out.
FOCUS = 6
#: The longest vectors, which are searched first to learn what score a result must reach.
LEADERS = 20_000
#: Query words that one pass over the documents looks for; more are dealt to several passes.
PASS_WORDS = 500_000
#: Rounding of the floating-point bounds.
MARGIN = 1 + 1e-9
#: ASCII letters and digits, A-Z lowered, and all other characters belong to terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() and not 65 <= c <= 90 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def known_terms(vocabulary: dict[bytes, int]):
    """A task function: (doc_id, text) to (doc_id, words, terms, counts), the document's number of terms and its
    terms in the vocabulary with their numbers of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = terms_of(text)
                found = Counter(words)
                own = sorted(vocabulary[w] for w in found.keys() & vocabulary.keys())
                by_number = {vocabulary[w]: found[w] for w in found.keys() & vocabulary.keys()}
                sizes.append(len(words))
                terms.append(own)
                counts.append([by_number[t] for t in own])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "words", "terms", "counts"])

    return count


def impacts(documents: int, corpus_words: int, weights: np.ndarray):
    """A function of (words, terms, counts) columns: the impacts of a document's terms and the vector's length.

    Both vectors of a product carry the root of a term's weight, so that common terms make no vector long.
    """
    def of(words: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        per_row = np.diff(counts.offsets.to_numpy())
        norm = 75 + 25 * words.to_numpy() * documents // corpus_words
        tf = counts.flatten().to_numpy()
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(norm, per_row))
        rows = np.repeat(np.arange(len(words)), per_row)
        squares = np.bincount(rows, weights[terms.flatten().to_numpy()] * impact.astype(float) ** 2, len(words))
        offsets = pa.array(np.concatenate([[0], np.cumsum(per_row)]), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(impact)), pa.array(np.sqrt(squares))], ["impacts", "length"])

    return F.arrow_udf(of, "struct<impacts:array<bigint>,length:double>")


@dataclass
class Query:
    """Terms by falling coordinates; ``weights`` count repeats of a term."""

    item: int
    terms: np.ndarray
    weights: np.ndarray
    squares: np.ndarray
    floor: int = 1

    @classmethod
    def of(cls, item: int, words: dict[int, int], weights: np.ndarray) -> Query:
        terms = np.array(list(words), np.int64)
        repeats = np.array(list(words.values()), np.int64)
        squares = repeats.astype(float) ** 2 * weights[terms]
        order = np.argsort(-squares, kind="stable")
        return cls(item, terms[order], (repeats * weights[terms])[order], squares[order])


class Bucket:
    """Some documents' vectors, with their coordinates sorted by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.ids = batch.column(0)
        terms, self.lengths = batch.column(1), batch.column(3).to_numpy()
        flat = terms.flatten().to_numpy()
        order = np.argsort(flat, kind="stable")
        self.rows = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))[order]
        self.impacts = batch.column(2).flatten().to_numpy()[order]
        self.starts = np.searchsorted(flat[order], np.arange(len(weights) + 1))
        self.weights, self.longest = weights, self.lengths.max()

    def coordinate(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.rows[own], self.impacts[own]

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score ``least`` or more, and their scores."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if math.sqrt(query.squares.sum()) * self.longest * MARGIN < least:
            return none
        score, seen = np.zeros(len(self.lengths), np.int64), np.zeros(len(self.lengths))
        for term, weight in zip(query.terms[:FOCUS], query.weights):
            rows, impact = self.coordinate(term)
            score[rows] += weight * impact
            seen[rows] += self.weights[term] * impact.astype(float) ** 2
        rest = np.sqrt(np.maximum(self.lengths ** 2 * MARGIN - seen, 0)) * math.sqrt(query.squares[FOCUS:].sum())
        alive = np.flatnonzero((score + rest) * MARGIN >= least)
        if not len(alive):
            return none
        exact = score[alive]
        for term, weight in zip(query.terms[FOCUS:], query.weights[FOCUS:]):
            rows, impact = self.coordinate(term)
            if len(rows):
                at = np.minimum(np.searchsorted(rows, alive), len(rows) - 1)
                exact += np.where(rows[at] == alive, weight * impact[at], 0)
        reached = exact >= least
        return alive[reached], exact[reached]


def best_of(queries: list[Query], weights: np.ndarray):
    """A task function: the TOP documents of each query among those of the task, as (item, doc_id, score)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q.item: [] for q in queries}
        floors = {q.item: q.floor for q in queries}
        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            if not batch.num_rows:
                continue
            bucket = Bucket(batch, weights)
            for query in queries:
                rows, scores = bucket.search(query, floors[query.item])
                if not len(rows):
                    continue
                if len(rows) > TOP:  # ties with the last place stay in the running
                    last = np.partition(scores, len(scores) - TOP)[len(scores) - TOP]
                    rows, scores = rows[scores >= last], scores[scores >= last]
                found = best[query.item] + list(zip((-scores).tolist(), bucket.ids.take(pa.array(rows)).to_pylist()))
                found.sort(key=lambda hit: (hit[0], hit[1] is None, hit[1] or 0))
                best[query.item] = found = found[:TOP]
                if len(found) == TOP:
                    floors[query.item] = max(query.floor, -found[-1][0])
        hits = [(item, doc_id, -score) for item, found in best.items() for score, doc_id in found]
        if hits:
            items, ids, scores = zip(*hits)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(ids, id_type), pa.array(scores, pa.int64())],
                                             ["item", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Return (item_id, rank, doc_id, score): the TOP documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, A-Z lowered. Only documents that score above 0 are
    returned; of equal scores the smaller doc_id comes first, a NULL one last. Rows of ``queries`` that repeat both id and text are one
    query; NULL and empty texts find nothing and are not found. Every row of ``docs`` is a document of its own.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "ranked-search")
    items = work.store(queries.select("item_id", "text").where("text is not null").distinct()
                       .withColumn("item", F.monotonically_increasing_id()), "items")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // (PASS_WORDS * 2))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item bigint, doc_id {id_type}, score bigint")]
    for number in range(passes):
        asked = {r.item: Counter(terms_of(r.text.encode())) for r in
                 items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).select("item", "text").collect()}
        vocabulary = {w: n for n, w in enumerate(sorted(set().union(*asked.values())))}
        if vocabulary:
            found.append(search_pass(docs, asked, vocabulary, work, number, id_type))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))


def search_pass(docs: DataFrame, asked: dict[int, Counter], vocabulary: dict[bytes, int], work: Workspace, number: int,
                id_type: str) -> DataFrame:
    """The best documents of each task for some of the queries: (item, doc_id, score)."""
    known = work.store(docs.select("doc_id", "text").mapInArrow(
        known_terms(vocabulary), f"doc_id {id_type}, words bigint, terms array<int>, counts array<bigint>"), f"terms-{number}")
    documents, corpus_words = known.where("words > 0").agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in known.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    vector = impacts(documents, max(corpus_words, 1), weights)
    vectors = (known.where(F.size("terms") > 0).withColumn("vector", vector("words", "terms", "counts"))
               .select("doc_id", "terms", "vector.impacts", "vector.length"))
    longest_first = F.col("length").desc()
    # Copies of one text are equally long; their ids deal them to several tasks.
    vectors = work.store(vectors.repartitionByRange(longest_first, "doc_id").sortWithinPartitions(longest_first), f"vectors-{number}")
    work.drop(f"terms-{number}")
    searched = [Query.of(item, {vocabulary[w]: n for w, n in words.items()}, weights) for item, words in asked.items() if words]
    hits_ddl = f"item bigint, doc_id {id_type}, score bigint"
    share = max(1 - LEADERS / max(documents, 1), 0.0)
    cut = vectors.agg(F.percentile_approx("length", share, 10_000)).first()[0]
    if cut is None:
        return vectors.sparkSession.createDataFrame([], hits_ddl)
    leaders = vectors.where(F.col("length") >= cut).mapInArrow(best_of(searched, weights), hits_ddl)
    place = Window.partitionBy("item").orderBy(F.col("score").desc())
    floors = {r.item: r.score for r in leaders.withColumn("place", F.row_number().over(place)).where(F.col("place") == TOP).collect()}
    for query in searched:
        query.floor = max(floors.get(query.item, 1), 1)
    return work.store(vectors.mapInArrow(best_of(searched, weights), hits_ddl), f"hits-{number}")
