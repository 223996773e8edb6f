"""Topics of reviewers' comments: what feedback revolves around where nobody has coded it.

A topic is a distribution over words, and a comment a mixture of topics. Both come from latent Dirichlet allocation,
trained in small random batches (online variational Bayes), so that a fit passes over the comments a fixed number of
times. Comments are taken apart once, and their mixtures are found for many comments at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model, PipelineModel
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.shipping import ship_by_value
from peerlake.functions.text import terms_of, with_terms
from peerlake.operators.coding import is_held_out
from peerlake.operators.extract import distinct_comments
from peerlake.session import Workspace

ship_by_value(__name__)

#: Steps of a fit, and how many of the equally many slices of the comments each takes: together four passes. A step takes
#: at least ``LEAST_IN_STEP`` comments if there are as many, so few comments are passed over more often.
STEPS, SLICES_IN_STEP, LEAST_IN_STEP = 25, 4, 2_000
#: How fast later steps lose weight, and the prior weights of a topic in a comment and of a word in a topic.
OFFSET, DECAY, TOPIC_PRIOR, WORD_PRIOR = 16.0, 0.6, 0.1, 0.01
#: A mixture is found when its weights change by less than this on average, or after so many rounds.
CLOSE, MOST_ROUNDS = 1e-3, 200
#: Words of comments that are worked on at a time; their weights then fit a core's cache.
AT_A_TIME = 32_768
BAGS = "slice int, comments array<bigint>, sizes array<int>, places array<int>, counts array<int>, words array<string>, found_in array<int>"
BAG_NAMES = [column.split()[0] for column in BAGS.split(", ")]


def comment_terms(comments: DataFrame) -> DataFrame:
    """One row per comment id with its words in text order: (CommentID, terms)."""
    rows = with_terms(distinct_comments(comments).select(F.col("id").alias("CommentID"), "comment"), "comment", "terms")
    return rows.select("CommentID", "terms")


def word_bags(comments: DataFrame, seed: int = 1) -> DataFrame:
    """The comments as bags of words, some hundred comments in a row.

    ``slice`` is -1 for held-out comments and else a random number below ``STEPS``. A comment has ``sizes`` different
    words, given by their ``places`` in the row's list ``words`` and their ``counts``; ``found_in`` counts the row's
    comments that hold a word. Bags are returned as they are, so that what is made here can be stored and used for more.
    """
    if set(comments.columns) == set(BAG_NAMES):
        return comments
    in_slice = F.when(is_held_out(F.col("id")), -1).otherwise(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(STEPS)))
    return distinct_comments(comments).select("id", in_slice.cast("int").alias("slice"), "comment").mapInArrow(_bags, BAGS)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, slices, terms = batch.column(0).to_numpy(), batch.column(1).to_numpy(), terms_of(batch.column(2))
        coded = terms.flatten().dictionary_encode()
        known = max(len(coded.dictionary), 1)
        order = np.argsort(slices, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        keys, counts = np.unique(np.repeat(place, pc.list_value_length(terms)) * known + coded.indices.to_numpy(), return_counts=True)
        owner, codes = np.divmod(keys, known)
        sizes = np.bincount(owner, minlength=len(order))
        rows = []
        for one in np.unique(slices):
            first, last = np.searchsorted(slices[order], [one, one + 1])
            start, end = np.searchsorted(owner, [first, last])
            used, places, found_in = np.unique(codes[start:end], return_inverse=True, return_counts=True)
            rows.append((one, ids[order[first:last]], sizes[first:last], places, counts[start:end], coded.dictionary.take(pa.array(used)), found_in))
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32())] + [
            pa.ListArray.from_arrays(np.cumsum([0] + [len(r[i]) for r in rows]).astype(np.int32),
                                     pa.concat_arrays([pa.array(r[i]).cast(kind) for r in rows]))
            for i, kind in enumerate([pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.int32()], 1)], BAG_NAMES)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for x > 0, to about six digits."""
    y = x + 3
    z = 1 / (y * y)
    return y * np.exp(-0.5 / y - z * (1 / 12 - z / 120) - (3 * x * x + 6 * x + 2) / (x * (x + 1) * (x + 2)))


def _digamma(x: np.ndarray) -> np.ndarray:
    """digamma(x) for x > 0."""
    y = x + 8.0
    return np.log(y) - 0.5 / y - 1 / (12 * y**2) + 1 / (120 * y**4) - sum(1 / (x + i) for i in range(8))


def _trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of digamma(x) for x > 0."""
    y = x + 8.0
    return 1 / y + 0.5 / y**2 + 1 / (6 * y**3) - 1 / (30 * y**5) + sum(1 / (x + i)**2 for i in range(8))


def _word_weights(weights: np.ndarray) -> np.ndarray:
    """How strongly each word speaks for each topic, relative to the word's strongest topic."""
    logs = _digamma(weights) - _digamma(weights.sum(axis=1, keepdims=True))
    return np.exp(logs - logs.max(axis=0)).astype(np.float32)


def _settle(speak: np.ndarray, times: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """The topics' weights in comments that have the same number of words (topic, comment).

    Each round gives the words to the topics by the weights and takes the weights from that. Two rounds show where a
    comment is heading, and the next one starts from there (squared extrapolation), which saves most of the rounds.
    """
    weights = np.empty((len(prior), times.shape[1]), np.float32)
    left = np.arange(times.shape[1])
    start = prior + times.sum(axis=0) / len(prior)
    for _ in range(MOST_ROUNDS // 2):
        once = _round(start, speak, times, prior)
        step = once - start
        open_ = np.abs(step).mean(axis=0) >= CLOSE
        if np.count_nonzero(open_) < 0.8 * len(left):
            weights[:, left] = once
            if not open_.any():
                return weights
            left, start, once, step, speak, times = (a.compress(open_, axis=-1) for a in (left, start, once, step, speak, times))
        bend = _round(once, speak, times, prior) - once - step
        far = np.sqrt((step * step).sum(axis=0) / np.maximum((bend * bend).sum(axis=0), 1e-12)).clip(1, None)
        start = np.maximum(start + far * (2 * step + far * bend), prior)
    weights[:, left] = once
    return weights


def _round(weights: np.ndarray, speak: np.ndarray, times: np.ndarray, prior: np.ndarray) -> np.ndarray:
    share = _exp_digamma(weights)
    return prior + share * np.einsum("kwd,wd->kd", speak, times / np.einsum("kwd,kd->wd", speak, share))


def _mixtures(batch: pa.RecordBatch, words: pa.Array, speaks: np.ndarray, prior: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """The topics' weights in each comment of the bags, a column per comment; a comment without known words has zeros.

    Adds to ``sums``, if given, how often each word stands for each topic.
    """
    column = {name: batch.column(name) for name in BAG_NAMES[1:]}
    sizes, places, counts = (column[name].flatten().to_numpy() for name in ("sizes", "places", "counts"))
    lists = pc.list_value_length(column["words"]).to_numpy()
    known = pc.fill_null(pc.index_in(column["words"].flatten(), value_set=words), -1).to_numpy()
    found = known[places + np.repeat(np.cumsum(lists) - lists, pc.list_value_length(column["places"]))]
    owner = np.repeat(np.arange(len(sizes)), sizes)[found >= 0]
    counts, found = counts[found >= 0].astype(np.float32), found[found >= 0]
    sizes = np.bincount(owner, minlength=len(sizes))
    starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
    result = np.zeros((len(prior), len(sizes)), np.float32)
    end, least = len(order), np.count_nonzero(sizes == 0)
    prior = prior.astype(np.float32)[:, None]
    while end > least:
        # Comments of similar length, the longest first; shorter ones are filled up with words that count nothing.
        width = sizes[order[end - 1]]
        some = order[max(least, end - max(1, AT_A_TIME // width)):end]
        end -= len(some)
        at = np.arange(width)[:, None]
        real = at < sizes[some]
        at = np.where(real, starts[some] + at, 0)
        ids, times = found[at], np.where(real, counts[at], np.float32(0))
        speak = speaks.take(ids, axis=1)
        weights = _settle(speak, times, prior)
        result[:, some] = weights
        if sums is not None:
            share = _exp_digamma(weights)
            ratio = times / np.einsum("kwd,kd->wd", speak, share)
            for topic, total in enumerate(sums):
                total += np.bincount(ids.ravel(), (speak[topic] * ratio * share[topic]).ravel(), len(total))
    return result


class TopicModel(Model, MLWritable, MLReadable):
    """Fitted topics: ``weights`` has a row per topic and a column for each of the ``words``, ``prior`` a weight per topic.

    Turns comments, or their bags of words, into (CommentID, mixture).
    """

    def __init__(self, words: pa.Array, weights: np.ndarray, prior: np.ndarray):
        super().__init__()
        self.words, self.weights, self.prior = words, weights, prior

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bags = word_bags(dataset)
        model = bags.sparkSession.sparkContext.broadcast((self.words, _word_weights(self.weights), self.prior))

        def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _mixtures(batch, *model.value).T.astype(float)
                found /= np.maximum(found.sum(axis=1, keepdims=True), 1e-9)
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column("comments").flatten(), pa.ListArray.from_arrays(offsets, found.ravel())],
                                                 ["CommentID", "mixture"])

        return bags.mapInArrow(mix, "CommentID bigint, mixture array<double>")

    def write(self) -> MLWriter:
        return _TopicWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TopicReader()


class _TopicWriter(MLWriter):
    def __init__(self, model: TopicModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"prior": self.model.prior.tolist()})
        _word_table(self.sparkSession, self.model).write.parquet(f"{path}/words")


class _TopicReader(MLReader):
    def load(self, path: str) -> TopicModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.parquet(f"{path}/words").orderBy("term").toArrow().combine_chunks()
        weights = np.array(table["weights"].to_pylist()).T
        model = TopicModel(pa.array(table["term"].to_pylist(), pa.string()), weights, np.array(metadata["prior"]))
        return model._resetUid(metadata["uid"])


def _word_table(spark: SparkSession, model: TopicModel) -> DataFrame:
    lists = pa.ListArray.from_arrays(np.arange(len(model.words) + 1, dtype=np.int32) * len(model.prior), model.weights.T.ravel())
    return spark.createDataFrame(pa.table({"term": model.words, "weights": lists}))


def train_topics(comments: DataFrame, topics: int = 10, least_comments: int = 10, seed: int = 1) -> PipelineModel:
    """Fit ``topics`` topics to the comments, or bags of words, that are not held out.

    The vocabulary is every word that ``least_comments`` of them or more contain; if there is none, this raises. The
    model holds one number per topic and word, on the driver too.
    """
    bags = word_bags(comments, seed)
    if bags is not comments:
        bags = Workspace(comments.sparkSession, "topic-words").store(bags, "bags", "slice")
    bags = bags.where("slice >= 0")
    words = (bags.select(F.inline(F.arrays_zip("words", "found_in"))).groupBy("words").agg(F.sum("found_in").alias("n"))
             .where(F.col("n") >= least_comments).select("words").toArrow()["words"])
    words = pa.array(sorted(words.to_pylist()), pa.string())
    if not len(words):
        raise ValueError(f"no word is in {least_comments} comments or more")
    in_slice = dict(bags.groupBy("slice").agg(F.sum(F.size("comments"))).collect())
    n_comments = sum(in_slice.values())
    slices = min(STEPS, max(SLICES_IN_STEP, math.ceil(STEPS * LEAST_IN_STEP / n_comments)))
    weights, prior = np.random.default_rng(seed).gamma(100, 0.01, (topics, len(words))), np.full(topics, TOPIC_PRIOR)
    for step in range(STEPS):
        taken = [(step * slices + i) % STEPS for i in range(slices)]
        sums, logs, n = _stand_for(bags.where(F.col("slice").isin(taken)), words, weights, prior)
        if n:
            pace = (OFFSET + step + 1) ** -DECAY
            whole = n_comments / sum(in_slice.get(i, 0) for i in taken)
            weights = (1 - pace) * weights + pace * (sums * whole + WORD_PRIOR)
            prior = _better_prior(prior, logs / n, pace)
    return PipelineModel(stages=[TopicModel(words, weights, prior)])


def _stand_for(bags: DataFrame, words: pa.Array, weights: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """How often each word stands for each topic in the bags, the sum of the comments' expected log shares of each topic,
    and the number of comments with known words."""
    model = bags.sparkSession.sparkContext.broadcast((words, _word_weights(weights), prior))
    topics = len(prior)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two columns more than words: the log shares, and the number of comments.
        sums = np.zeros((topics, len(model.value[0]) + 2))
        for batch in batches:
            found = _mixtures(batch, *model.value, sums[:, :-2]).astype(float)
            found = found[:, found[0] > 0]
            sums[:, -2] += (_digamma(found) - _digamma(found.sum(axis=0))).sum(axis=1)
            sums[:, -1] += found.shape[1]
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in sums)], names)

    names = ["word", *(f"topic_{i}" for i in range(topics))]
    added = bags.mapInArrow(add_up, "word bigint, " + ", ".join(f"{name} double" for name in names[1:]))
    table = added.groupBy("word").agg(*(F.sum(name).alias(name) for name in names[1:])).toArrow()
    model.destroy()
    sums = np.zeros((topics, len(words) + 2))
    sums[:, table["word"].to_numpy()] = [table[name].to_numpy() for name in names[1:]]
    return sums[:, :-2], sums[:, -2], int(sums[0, -1])


def _better_prior(prior: np.ndarray, logs: np.ndarray, pace: float) -> np.ndarray:
    """The topics' prior weights after a Newton step towards those that suit the comments' mean log shares ``logs`` best."""
    slope = _digamma(prior.sum()) - _digamma(prior) + logs
    bend, common = -_trigamma(prior), _trigamma(prior.sum())
    better = prior - pace * (slope - (slope / bend).sum() / (1 / common + (1 / bend).sum())) / bend
    return better if (better > 0).all() else prior


def topic_words(model: PipelineModel) -> DataFrame:
    """(topic, term, share): the probability of every word of the vocabulary in every topic."""
    fitted = model.stages[0]
    shares = TopicModel(fitted.words, fitted.weights / fitted.weights.sum(axis=1, keepdims=True), fitted.prior)
    return _word_table(SparkSession.active(), shares).select("term", F.posexplode("weights").alias("topic", "share")).select("topic", "term", "share")


def topic_mixtures(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """(CommentID, mixture): the share of each topic in each comment; all are 0 where no word is in the vocabulary."""
    return model.transform(comments)
