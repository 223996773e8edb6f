"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is lower-cased; letters stay and everything else becomes a space. Its subwords are all runs of
three and four bytes, word borders included, hashed into a table of embeddings. Their average goes
through a linear layer and a softmax. Both are trained by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.llm.tables import text_key

BUCKETS, DIMENSIONS, EPOCHS, RATE = 1 << 16, 16, 6, 0.5
#: Rows per language that a model learns from, at most.
SAMPLE = 800
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BLANK = bytes(c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
CHUNK = 1 << 22
SHARES = pa.struct([("ids", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
VERDICT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def subwords(text: bytes) -> np.ndarray:
    """Bucket of every run of three and of four bytes that is not blank."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    three = b[:-3] * np.uint32(0x01000193) ^ b[1:-2] * np.uint32(0x85EBCA6B) ^ b[2:-1] * np.uint32(0xC2B2AE35)
    four = three * np.uint32(0x9E3779B1) ^ b[3:] * np.uint32(0x27D4EB2F)
    kept = (b[:-3] != 32) | (b[1:-2] != 32)
    both = np.concatenate([three[kept], four[kept]])
    return ((both ^ (both >> np.uint32(15))) & np.uint32(BUCKETS - 1)).astype(np.int32)


def prepare(text: str) -> bytes:
    return b"  " + b" ".join(text.lower().encode().translate(BLANK).split()) + b"   "


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max())
    return e / e.sum()


@dataclass
class LanguageModel:
    """``table`` holds, for each subword, what it adds to the languages' scores: the product of
    its embedding and the linear layer. Below ``threshold`` a prediction is rejected."""
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        data, total, n = prepare(text), np.zeros(len(self.languages)), 0
        for at in range(0, len(data) - 3, CHUNK):  # chunks overlap by three bytes: no subword is lost
            ids = subwords(data[at:at + CHUNK + 3])
            total += self.table[ids].sum(axis=0, dtype=np.float64)
            n += len(ids)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> dict:
        if not text or not LETTER.search(text) or not self.languages:
            return {"lang": UNKNOWN, "score": 0.0, "rejected": True}
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return {"lang": self.languages[best], "score": float(p[best]), "rejected": bool(p[best] < self.threshold)}


def subword_shares(text: str) -> dict:
    """The buckets of a text's subwords and their shares of all."""
    counts, data = np.zeros(BUCKETS, np.int64), prepare(text)
    for at in range(0, len(data) - 3, CHUNK):
        counts += np.bincount(subwords(data[at:at + CHUNK + 3]), minlength=BUCKETS)
    ids = np.flatnonzero(counts)
    return {"ids": ids.astype(np.int32), "shares": (counts[ids] / max(counts.sum(), 1)).astype(np.float32)}


def train(rows: list[tuple[np.ndarray, np.ndarray, str]], seed: int = 7) -> LanguageModel:
    """Fit a model to (subwords, their shares, language) rows; a tenth of them calibrates its scores and its rejection.

    The threshold is what all but one in a thousand of the rightly predicted calibration rows reach,
    and no more than one half.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, _, lang in rows})
    rows = [rows[i] for i in rng.permutation(len(rows))]
    bags = [(ids, shares, languages.index(lang)) for ids, shares, lang in rows]
    held = bags[:len(bags) // 10]
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, step = EPOCHS * max(len(bags) - len(held), 1), 0
    for _ in range(EPOCHS):
        for ids, share, lang in bags[len(held):]:
            rate, step = RATE * (1 - step / steps), step + 1
            mean = share @ embedding[ids]
            error = softmax(mean @ layer + bias)
            error[lang] -= 1
            embedding[ids] -= rate * len(ids) ** 0.5 * share[:, None] * (layer @ error)
            layer -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
    model = LanguageModel(languages, embedding @ layer, bias)
    if held:
        z = np.array([share @ model.table[ids] + bias for ids, share, _ in held], np.float64)
        truth = np.array([lang for _, _, lang in held])
        spread = lambda t: np.array([softmax(x / t) for x in z])
        loss = lambda t: -np.log(spread(t)[np.arange(len(z)), truth] + 1e-12).mean()
        model.temperature = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.5, 2.0, 3.0), key=loss)
        best = spread(model.temperature)
        right = best.max(axis=1)[best.argmax(axis=1) == truth]
        model.threshold = float(min(0.5, np.quantile(right, 0.001))) if len(right) else 0.0
    return model


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows: ``sample`` rows of each language at most, picked by a hash
    of their id and text, with whole texts. Rows without text, letters or language teach nothing.

    Only hashes are ranked, and only the picked texts' subwords reach the driver, BUCKETS of a text at most."""
    place = F.xxhash64("doc_id", "text", F.lit("sample")).alias("place")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang", place)
    first = Window.partitionBy("lang").orderBy("place")
    last = (usable.select("lang", "place").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= sample)
            .groupBy(F.col("lang").alias("of_lang")).agg(F.max("place").alias("last")))
    # One row per language, of which the model holds a column of its table each.
    picked = usable.join(F.broadcast(last), usable["lang"] == last["of_lang"]).where("place <= last").dropDuplicates(["lang", "place"])
    shares = F.arrow_udf(lambda texts: pa.array([subword_shares(t.as_py()) for t in texts], SHARES), "struct<ids:array<int>,shares:array<float>>")
    table = picked.select("lang", "place", shares("text").alias("x")).orderBy("lang", "place").select("lang", "x.ids", "x.shares").toArrow()
    columns = (table.column(c).combine_chunks() if table.num_rows else [] for c in ("ids", "shares"))
    bags = [(ids.values.to_numpy(), shares.values.to_numpy(), lang) for ids, shares, lang in zip(*columns, table.column("lang").to_pylist())]
    return train(bags)


def predict_language(model: LanguageModel):
    """A function of a text column that returns a struct of lang, score and rejected."""
    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(t.as_py()) for t in texts], VERDICT)

    return predict


def held_out(part: int = 0, parts: int = 5):
    """Documents whose id falls into one part of ``parts`` by the CRC-32 of its digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document, learning from those that are not held out. Texts that
    are NULL or have no letter get ``und``."""
    verdict = predict_language(fit_languages(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), verdict("text").alias("x")).select(
        "doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.rejected")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows whose language the model recognises, with their columns unchanged.

    If no row with letters has a language, none can be learned or ruled out, and all rows with letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    verdict = predict_language(model)
    return docs.where(~verdict("text")["rejected"])
