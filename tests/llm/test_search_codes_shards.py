"""Ranked search, vector codes and shards against plain Python, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlake.llm import ranked_search, sharding, vector_codes

WORDS = ("river stone cloud engine market yellow window garden paper silver forest bridge candle harbor mirror pepper é的x2 A1 "
         "Rocket").split()
ODD = [None, "", " .,!", "river", "River river RIVER", "é的x2-a1", "x" * 50_000, "river " * 3000, "0 1 2"]


def made_up_docs(n=300, seed=3):
    draw = random.Random(seed)
    texts = ODD + [" ".join(draw.choice(WORDS[:draw.randint(2, len(WORDS))]) for _ in range(draw.randint(1, 60))) for _ in range(n)]
    return [(i * 3, t) for i, t in enumerate(texts + texts[20:60])]  # repeated texts tie


def plain_ranks(docs, items):
    terms = {d: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
             for d, t in docs}
    terms = {d: c for d, c in terms.items() if c}
    n_docs, words = len(terms), sum(sum(c.values()) for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items:
        asked = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        scores = []
        for d, c in terms.items():
            m = 100 - 25 + (25 * sum(c.values()) * n_docs) // words
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 12 * m)) for t in asked)
            if s > 0:
                scores.append((-s, d))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:20])]
    return sorted(out)


@pytest.mark.parametrize("leaders, pass_words, batch", [(20_000, 500_000, 10_000), (10, 40, 7)])
def test_ranked_search(spark, monkeypatch, leaders, pass_words, batch):
    monkeypatch.setattr(ranked_search, "LEADERS", leaders)
    monkeypatch.setattr(ranked_search, "PASS_WORDS", pass_words)
    docs = made_up_docs()
    items = [(1, "river stone river"), (2, "cloud"), (3, None), (4, "unknown"), (5, " ".join(WORDS)), (6, "Yellow é的X2 a1 0"), (7, "")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = ranked_search.ranked_documents(
            spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, rank int").repartition(3),
            spark.createDataFrame([(*i, "x") for i in [*items, items[0]]], "item_id bigint, text string, score string"))
        assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_ranked_search_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "river"), (5, "river"), (5, "river")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "river")], "item_id bigint, text string")
    found = ranked_search.ranked_documents(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [(None, 1, 5), (None, 2, 5), (None, 3, None)]
    assert ranked_search.ranked_documents(docs.where("false"), items).isEmpty()
    assert ranked_search.ranked_documents(docs, items.where("false")).isEmpty()


def plain_codes(rows):
    """Every part is compared with every entry."""
    kept = [(i, np.floor(np.array(v, float) * 4096).astype(int).reshape(8, -1), label) for i, v, label in sorted(rows, key=lambda r: r[0])
            if v is not None and None not in v and np.isfinite(v).all()]
    books = np.array([[x[p] for _, x, _ in kept[:16]] for p in range(8)])

    def assign():
        d = np.array([[((books[p] - x[p]) ** 2).sum(axis=1) for p in range(8)] for _, x, _ in kept])
        return d.argmin(axis=2), d.min(axis=2)

    for _ in range(6):
        codes, _ = assign()
        for p in range(8):
            for k in range(len(books[p])):
                own = [x[p] for (_, x, _), c in zip(kept, codes) if c[p] == k]
                if own:
                    books[p][k] = [int(t) // len(own) for t in np.sum(own, axis=0)]
    codes, errors = assign()
    by_label = Counter()
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += int(e.sum())
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {i: (bytes(c.tolist()).hex(), int(e.sum()), by_label[label], digest) for (i, _, label), c, e in zip(kept, codes, errors)}


VECTORS = "vec_id bigint, embedding array<float>, label int, code string"


@pytest.mark.parametrize("n", [5, 400])
def test_vector_codes(spark, n):
    draw = np.random.default_rng(n)
    rows = [(i, draw.normal(i % 5 / 8, 0.1, 32).astype(np.float32).tolist(), [None, 1, 2][i % 3]) for i in range(n)]
    rows += [(900, rows[0][1], 1), (901, None, 1), (902, [None] * 32, 2), (903, [float("nan")] * 32, 2), (904, [float("inf")] + [0.0] * 31, 2),
             (905, [0.0] * 32, None)]
    found = vector_codes.code_report(spark.createDataFrame([(*r, "x") for r in rows], VECTORS).repartition(3))
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found.collect()} == plain_codes(rows)


def test_vector_codes_of_odd_rows(spark):
    rows = [(1, [0.5] * 9, 1, "x"), (2, [0.5] * 4, 1, "x"), (3, [], 1, "x"), (1, [0.5] * 9, 1, "x"), (None, [3e38] * 9, None, "x")]
    docs = spark.createDataFrame(rows, VECTORS)
    assert sorted((r.vec_id or 0, r.error) for r in vector_codes.code_report(docs).collect()) == [(0, 0), (1, 0), (1, 0)]
    assert vector_codes.code_report(docs.where("false")).isEmpty()


def test_cells_prune_entries_but_never_the_nearest():
    draw = np.random.default_rng(1)
    book = vector_codes.Codebook(draw.integers(-4000, 4000, (16, 2)))
    x = draw.integers(-6000, 6000, (5000, 2))
    code, error = book.nearest(x)
    distances = ((x[:, None, :] - book.entries) ** 2).sum(axis=2)
    assert (code == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()
    assert book.candidates(x).mean() < 0.6


def shard_rows(spark, ids, shards, **how):
    docs = spark.createDataFrame([(i, "a", 1) for i in ids], "doc_id bigint, shard string, number int").repartition(5)
    return [(r.doc.doc_id, r.shard, r.slot) for r in sharding.ring_shards(docs, shards, **how).collect()]


def test_shards_are_equally_large_and_few_rows_move(spark):
    ids = [*range(5000)]
    before, after = shard_rows(spark, ids, 40), shard_rows(spark, ids, 41)
    for rows, shards in ((before, 40), (after, 41)):
        sizes = Counter(s for _, s, _ in rows)
        assert len(rows) == len(ids) and set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
        assert {(s, k) for _, s, k in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert sorted(before) == sorted(shard_rows(spark, ids, 40))
    old = {i: s for i, s, _ in before}
    assert sum(old[i] != s for i, s, _ in after) < 0.2 * len(ids)  # dealing by remainder moves nearly all


def test_a_hot_key_fills_several_shards_and_slack_keeps_rows_at_home(spark):
    ids = [None] * 300 + [7] * 300 + [*range(100, 400)]
    sizes = Counter(s for _, s, _ in shard_rows(spark, ids, 9))
    assert set(sizes.values()) == {100}
    assert max(Counter(s for _, s, _ in shard_rows(spark, [*range(3000)], 10, slack=0.5)).values()) <= 450
    assert shard_rows(spark, [], 4) == []
    assert sorted(k for _, _, k in shard_rows(spark, [1], 4)) == [0]


def test_shards_are_written_whole(spark, tmp_path):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sharding.write_shards(docs, f"{tmp_path}/out", 4)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.groupBy("shard").count().select("count").distinct().collect() == [(250,)]
    assert back.select("doc.*").exceptAll(docs).isEmpty()
