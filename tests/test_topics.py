"""Comment topics: do they predict words that they have not seen?"""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peerlake.functions.text import terms_of, terms_py
from peerlake.operators import coding, topics
from peerlake.plans import jobs
from peerlake.session import Workspace


def _gain(words, texts, counts):
    """How much better the second, fourth ... words of a text are predicted by the mixture of topics that suits its first,
    third ... words best than by all words' overall shares (mean difference of log probabilities)."""
    total = sum(counts.values())
    gained = []
    for text in texts:
        known = [t for t in text if t in words]
        if len(known) < 2:
            continue
        seen, mixture = np.array([words[t] for t in known[::2]]), np.full(10, 0.1)
        for _ in range(50):
            parts = seen * mixture
            mixture = (parts / parts.sum(axis=1, keepdims=True)).mean(axis=0)
        gained += [math.log(words[t] @ mixture) - math.log(counts[t] / total) for t in known[1::2]]
    return sum(gained) / len(gained)


def test_topics_predict_the_rest_of_held_out_comments(spark, sf001):
    comments = jobs.load_tables(spark, sf001).comments
    rows = [(r.topic, r.term, r.share) for r in jobs.comment_topics_job(spark, sf001).collect()]
    terms = {r.CommentID: r.terms for r in topics.comment_terms(comments).collect()}
    held = [t for i, t in terms.items() if i % 5 == 0]
    counts, found_in = {}, {}
    for i, text in terms.items():
        if i % 5:
            for t in text:
                counts[t] = counts.get(t, 0) + 1
            for t in set(text):
                found_in[t] = found_in.get(t, 0) + 1
    vocabulary = {t for t, n in found_in.items() if n >= 10}
    assert {(k, t) for k, t, _ in rows} == {(k, t) for k in range(10) for t in vocabulary} and len(rows) == 10 * len(vocabulary)
    words = {t: np.zeros(10) for t in vocabulary}
    for k, t, share in rows:
        assert share > 0
        words[t][k] = share
    assert sum(words.values()) == pytest.approx(np.ones(10), abs=1e-6)
    assert _gain(words, held, {t: counts[t] for t in vocabulary}) > 0.3


def test_every_comment_gets_a_mixture(spark):
    # Comments made up for the test; one id is repeated, one text is missing, one has no known word.
    texts = ["the title is clear", "the source is missing", None, "???", "the title is clear"]
    rows = [(i, i // 3, texts[i % 5]) for i in range(100)] + [(1, 0, texts[1])]
    comments = spark.createDataFrame(rows, "id BIGINT, peer_review_id BIGINT, comment STRING")
    model = topics.train_topics(comments, topics=3)
    found = {r.CommentID: r.mixture for r in topics.topic_mixtures(model, comments).collect()}
    assert sorted(found) == list(range(100)) and all(len(m) == 3 for m in found.values())
    assert all(sum(found[i]) == pytest.approx(0 if texts[i % 5] in (None, "???") else 1) for i in found)
    assert topics.topic_words(model).groupBy("topic").agg(F.sum("share").alias("s")).where("abs(s - 1) > 1e-6").isEmpty()


def test_comments_are_read_once_for_topics_and_mixtures(spark, workdir):
    # Comments made up for the test.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ddl = "id BIGINT, peer_review_id BIGINT, comment STRING"
    rows = [(i, i // 3, ["the title is clear", "a source is missing", ""][i % 3]) for i in range(90)]
    bags = Workspace(spark, "test").store(topics.word_bags(spark.createDataFrame(rows, ddl).mapInArrow(counted, ddl)), "bags", "slice")
    model = topics.train_topics(bags, topics=2)
    found = {r.CommentID: r.mixture for r in topics.topic_mixtures(model, bags).collect()}
    assert read.value == 90 and sorted(found) == list(range(90))
    coding.keep_model(model, workdir)
    later = topics.topic_mixtures(coding.kept_model(spark, workdir), spark.createDataFrame(rows[:9], ddl)).collect()
    assert len(later) == 9 and all(r.mixture == pytest.approx(found[r.CommentID], abs=1e-5) for r in later)


def test_mixtures_settle_where_one_more_round_changes_nothing(monkeypatch):
    monkeypatch.setattr(topics, "AT_A_TIME", 50)
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(random.choice(words + ["unknown"], n)) for n in (0, 1, 2, 5, 9, 30, 200)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array([0, 1, 0, 1, 0, 1, 0], pa.int32()), pa.array(texts)], ["id", "slice", "comment"])
    [bags] = topics._bags([batch])
    speaks, prior, sums = random.random((3, 40), np.float32), np.full(3, 0.1), np.zeros((3, 40))
    found = topics._mixtures(bags, pa.array(words), speaks, prior, sums)
    counts = [sum(t != "unknown" for t in text.split()) for text in texts]
    for comment, weights in zip(bags["comments"].flatten().to_pylist(), found.T.astype(float)):
        at = [words.index(t) for t in texts[comment].split() if t != "unknown"]
        share = np.array([math.exp((math.lgamma(w + 1e-4) - math.lgamma(w - 1e-4)) / 2e-4) for w in weights]) if at else np.zeros(3)
        parts = speaks[:, at] * share[:, None]
        again = prior + (parts / parts.sum(axis=0)).sum(axis=1) if at else share
        assert weights == pytest.approx(again, abs=5e-3)
    assert sums.sum() == pytest.approx(sum(counts), rel=1e-4)


def test_terms_of_many_texts_are_those_of_each():
    # Texts made up for the test: white space, marks that combine, letters that fold to two, a zero byte.
    texts = ["zz", None, "", "A b-c", "E\u0301x \u00df 12\u0663 Z", "a\x00b", "\u2019tis", "end"]
    assert terms_of(pa.array(texts)[1:]).to_pylist() == [terms_py(t) for t in texts[1:]]
    assert terms_of(pa.array([None], pa.string())).to_pylist() == [[]] and len(terms_of(pa.array([], pa.string()))) == 0
