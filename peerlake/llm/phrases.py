"""Removal of repeated passages with phrase automata.

Windows of WINDOW words that stand in several documents are found by their hashes. The documents they
come from yield the passages, which are compiled into Aho-Corasick automata, sharded by the document that
owns them. Every stretch of text that may repeat a passage is streamed through its shard's automaton,
which compares the words themselves and locates each occurrence.
"""

from __future__ import annotations

from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from peerlake.llm.tables import text_key
from peerlake.session import Workspace

WINDOW = 13
#: Any window holds one whole block of this many words, counted from the start of its passage.
BLOCK = WINDOW // 2 + 1
#: Text whose windows, or passages, one task holds.
BUCKET_BYTES, SHARD_BYTES = 32 << 20, 2 << 20
LAST = (1 << 63) - 1

#: Text that a task hashes at once.
PORTION_BYTES = 8 << 20
LETTERS = ["bucket", "home", "who", "text_key", "n_lost", "n_owned", "lost", "owners", "owned"]
LETTERS_DDL = "bucket bigint, home bigint, " + ", ".join(f"{x} binary" for x in LETTERS[2:])
REPEATS_DDL = "who bigint, text_key bigint, lost binary, owners binary, owned binary"


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").split()


def window_hashes(words: list[bytes]) -> np.ndarray:
    ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(max(len(ids) - WINDOW + 1, 0), np.uint64)
    for k in range(WINDOW if len(total) else 0):
        total = (total ^ ids[k:k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return total


def settle(hashes: np.ndarray, docs: np.ndarray, who: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort windows by hash and document (numbered by rank). Returns their order, for each the place of the
    first one with its hash, and whether that one is in an earlier document."""
    order = np.lexsort((docs, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, first, who[docs[order]] > who[docs[order[first]]]


def letters(hashes: np.ndarray, docs: np.ndarray, who: np.ndarray, keys: np.ndarray, order: np.ndarray, first: np.ndarray,
            late: np.ndarray, homes: int) -> list[tuple]:
    """What documents learn about their windows, in one row for all documents of a home: those that an earlier
    document has (lost, with its id in owners) and those that later ones repeat (owned)."""
    lost, source = order[late], order[first[late]]
    owners, owned = who[docs[source]], np.unique(source)
    touched = np.union1d(docs[lost], docs[owned])
    home = (keys[touched].view(np.uint64) % np.uint64(homes)).astype(np.int64)
    by_home = np.argsort(home, kind="stable")
    touched, home = touched[by_home], home[by_home]
    place = np.zeros(len(who), np.int64)
    place[touched] = np.arange(len(touched))
    at_lost, at_owned = place[docs[lost]], place[docs[owned]]
    n_lost, n_owned = (np.bincount(x, minlength=len(touched)).astype(np.int32) for x in (at_lost, at_owned))
    by_doc = np.argsort(at_lost, kind="stable")
    lost, owners = hashes[lost][by_doc], owners[by_doc]
    owned = hashes[owned][np.argsort(at_owned, kind="stable")]
    ends_lost, ends_owned = (np.concatenate([[0], np.cumsum(n)]) for n in (n_lost, n_owned))
    edges = np.append(np.flatnonzero(np.diff(home, prepend=-1)), len(home))
    return [(-1 - int(home[i]), int(home[i]), who[touched[i:j]], keys[touched[i:j]], n_lost[i:j], n_owned[i:j],
             *(x[ends_lost[i]:ends_lost[j]] for x in (lost, owners)), owned[ends_owned[i]:ends_owned[j]])
            for i, j in pairwise(edges)]


def packed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(LETTERS)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:2]),
         *(pa.array([None if x is None else x.tobytes() for x in c], pa.binary()) for c in columns[2:])], LETTERS)


def unpacked(table: pa.Table) -> list[np.ndarray]:
    types = (np.int64, np.int64, np.int32, np.int32, np.uint64, np.int64, np.uint64)
    return [np.frombuffer(b"".join(x for x in table.column(c).to_pylist() if x), t) for c, t in zip(LETTERS[2:], types)]


def portions(batch: pa.RecordBatch):
    """Rows with about PORTION_BYTES of text at a time."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy())
    edges = np.flatnonzero(np.diff(size // PORTION_BYTES)) + 1
    return [batch.slice(i, j - i) for i, j in pairwise([0, *edges.tolist(), len(batch)]) if j > i]


def ask(buckets: int):
    """Settle windows that repeat inside a portion at once, and deal the first of each out by hash."""
    def run(batches):
        for batch in batches:
            for part in portions(batch):
                who, keys = part.column(0).to_numpy(), part.column(1).to_numpy()
                rank = np.argsort(who, kind="stable")
                who, keys = who[rank], keys[rank]
                texts = part.column(2).cast(pa.binary())
                found = [window_hashes(split_words(texts[int(i)].as_py())) for i in rank]
                hashes = np.concatenate(found)
                docs = np.repeat(np.arange(len(rank), dtype=np.int32), [len(x) for x in found])
                del found
                order, first, late = settle(hashes, docs, who)
                rows = letters(hashes, docs, who, keys, order, first, late, buckets)
                heads = np.sort(order[first == np.arange(len(order))])
                bucket = (hashes[heads] % np.uint64(buckets)).astype(np.int64)
                by_bucket = np.argsort(bucket, kind="stable")
                heads, bucket = heads[by_bucket], bucket[by_bucket]
                edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                for i, j in pairwise(edges):
                    there, counts = np.unique(docs[heads[i:j]], return_counts=True)
                    rows.append((int(bucket[i]), None, who[there], keys[there], counts.astype(np.int32), None, hashes[heads[i:j]], None, None))
                yield packed(rows)

    return run


def answer(buckets: int):
    """Settle the windows of one bucket; what portions have settled passes through."""
    def run(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return table
        who, keys, counts, _, hashes, _, _ = unpacked(table)
        rank = np.argsort(who, kind="stable")
        place = np.empty(len(rank), np.int32)
        place[rank] = np.arange(len(rank))
        docs, who, keys = np.repeat(place, counts), who[rank], keys[rank]
        ordered = np.sort(hashes)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        if not len(shared):
            return table.slice(0, 0)
        more = shared[np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)] == hashes
        hashes, docs = hashes[more], docs[more]
        return pa.Table.from_batches([packed(letters(hashes, docs, who, keys, *settle(hashes, docs, who), buckets))])

    return run


def gather(table: pa.Table) -> pa.Table:
    """One row for each document of a home, with all that it has learnt."""
    who, keys, n_lost, n_owned, lost, owners, owned = unpacked(table)
    order = np.lexsort((keys, who))
    new = np.ones(len(order), bool)
    new[1:] = (who[order[1:]] != who[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]])
    doc = np.empty(len(order), np.int64)
    doc[order] = np.cumsum(new) - 1
    firsts = order[new]
    columns = []
    for counts, values in ((n_lost, lost), (n_lost, owners), (n_owned, owned)):
        at = np.repeat(doc, counts)
        values = values[np.argsort(at, kind="stable")]
        ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(firsts)))])
        columns.append(pa.array([values[i:j].tobytes() for i, j in pairwise(ends)], pa.binary()))
    return pa.table([pa.array(who[firsts]), pa.array(keys[firsts]), *columns], ["who", "text_key", "lost", "owners", "owned"])


PIECES = pa.list_(pa.struct([("owner", pa.int64()), ("start", pa.int32()), ("text", pa.binary())]))
PIECES_DDL = "array<struct<owner:bigint,start:int,text:binary>>"


def stretches(text: bytes, found: dict) -> list[dict]:
    """The words under runs of windows that repeat one owner, and with owner NULL those that others repeat."""
    words = split_words(text)
    hashes = window_hashes(words)
    pieces = []

    def cut(flags: np.ndarray, owners: np.ndarray | None) -> None:
        places = np.flatnonzero(flags)
        if len(places):
            breaks = np.diff(places) != 1
            if owners is not None:
                breaks |= np.diff(owners[places]) != 0
            for run in np.split(places, np.flatnonzero(breaks) + 1):
                pieces.append({"owner": None if owners is None else int(owners[run[0]]), "start": int(run[0]),
                               "text": b" ".join(words[run[0]:run[-1] + WINDOW])})

    lost, owners, owned = (np.frombuffer(found[k], t) for k, t in
                           (("lost", np.uint64), ("owners", np.int64), ("owned", np.uint64)))
    if len(lost):
        order = np.argsort(lost, kind="stable")
        lost, owners = lost[order], owners[order]
        at = np.minimum(np.searchsorted(lost, hashes), len(lost) - 1)
        cut(lost[at] == hashes, owners[at])
    if len(owned):
        cut(np.isin(hashes, owned), None)
    return pieces


class PhraseAutomaton:
    """Finds windows of passages in a text. Blocks of the passages are its patterns; around a block that it meets,
    it compares the words of the passage one by one."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        self.ids: dict[bytes, int] = {}
        self.blocks = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        around: dict[tuple, dict] = {}
        for owner, text in passages:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in split_words(text)]
            for at in range(0, len(words) - BLOCK + 1, BLOCK):
                end = at + BLOCK
                context = (tuple(words[max(0, at - WINDOW + BLOCK):at][::-1]), tuple(words[end:end + WINDOW - BLOCK]))
                owners = around.setdefault(tuple(words[at:end]), {})
                owners[context] = min(owner, owners.get(context, owner))
        for block, contexts in around.items():
            self.blocks.add_word(block, list(contexts.items()))
        self.blocks.make_automaton()

    def locate(self, owner: int, text: bytes) -> list[list[int]]:
        """Stretches [start, end) of words covered by windows that the owner, or a document before it, has."""
        words = tuple(self.ids.get(w, 0) for w in split_words(text))
        covered: list[list[int]] = []
        for last, contexts in self.blocks.iter(words) if len(self.blocks) else ():
            start, end = last + 1 - BLOCK, last + 1
            for (left, right), first in contexts:
                if first > owner:
                    continue
                a, b = start, end
                for word in left:
                    if a == 0 or words[a - 1] != word:
                        break
                    a -= 1
                for word in right:
                    if b == len(words) or words[b] != word:
                        break
                    b += 1
                if b - a >= WINDOW:
                    covered.append([a, b])
        return merged(covered)


def merged(ranges: list) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


def locate(table: pa.Table) -> pa.Table:
    """Compile the passages of one shard and stream its stretches through them."""
    rows = list(zip(*(table.column(c).to_pylist() for c in ("owner", "text", "passage"))))
    automaton = PhraseAutomaton([(owner, text) for owner, text, passage in rows if passage])
    sought = [(owner, text) for owner, text, passage in rows if not passage]
    return pa.table({"owner": pa.array([o for o, _ in sought], pa.int64()), "text": pa.array([t for _, t in sought], pa.binary()),
                     "covered": pa.array([automaton.locate(o, t) for o, t in sought], pa.list_(pa.list_(pa.int32())))})


KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def remove(text: bytes | None, ranges: list | None) -> dict:
    words = split_words(text)
    gone = merged([(start + a, start + b) for start, covered in ranges or [] for a, b in covered])
    kept, at = [], 0
    for a, b in gone:
        kept += words[at:a]
        at = b
    kept += words[at:]
    return {"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()}


def remove_repeated_phrases(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_removed, text): each document without the words that lie in a window of
    WINDOW words that also stands in a document with a smaller id.

    Words are split at ASCII white space and compared unchanged; the kept ones are joined by one space. Windows
    are judged on the input, so the result doesn't depend on an order of removal. NULL texts have no words; a
    NULL id counts as the largest; rows that repeat an id take nothing from each other.
    """
    work = Workspace(docs.sparkSession, "phrases")
    who = F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST))
    rows = docs.select(who.alias("who"), text_key(docs["text"]).alias("text_key"), "doc_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    asked = rows.select("who", "text_key", "text").mapInArrow(ask(buckets), LETTERS_DDL)
    learnt = asked.groupBy("bucket").applyInArrow(answer(buckets), LETTERS_DDL)
    found = work.store(learnt.groupBy("home").applyInArrow(gather, REPEATS_DDL), "repeats")

    @F.arrow_udf(PIECES_DDL)
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        return pa.array([stretches(t, r) for t, r in zip(texts.cast(pa.binary()).to_pylist(), repeated.to_pylist())], PIECES)

    per_doc = found.select("who", "text_key", F.struct("lost", "owners", "owned").alias("repeated"))
    texts = rows.where("text is not null").select("who", "text_key", "text")
    pieces = work.store(texts.join(per_doc, ["who", "text_key"]).select("who", "text_key", F.inline(cut("text", "repeated"))), "pieces")
    work.drop("repeats")
    sought = pieces.where("owner is not null")
    passages = pieces.where("owner is null").select(F.col("who").alias("owner"), "text", F.lit(True).alias("passage"))
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    both = passages.unionByName(sought.select("owner", "text", F.lit(False).alias("passage"))).distinct()
    shards = both.groupBy(F.pmod(F.xxhash64("owner"), F.lit(size // SHARD_BYTES + 1)).alias("shard"))
    located = shards.applyInArrow(locate, "owner bigint, text binary, covered array<array<int>>")
    ranges = (sought.join(located, ["owner", "text"]).groupBy("who", "text_key")
              .agg(F.collect_set(F.struct("start", "covered")).alias("ranges")))
    ranges = work.store(ranges, "ranges")
    work.drop("pieces")

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def clean(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        places = [[(r["start"], r["covered"]) for r in x or []] for x in ranges.to_pylist()]
        return pa.array([remove(t, r) for t, r in zip(texts.cast(pa.binary()).to_pylist(), places)], KEPT)

    return (rows.join(ranges, ["who", "text_key"], "left").select("doc_id", clean("text", "ranges").alias("x"))
            .select("doc_id", "x.*"))


def phrase_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, how many of them go, and a digest of what is kept."""
    return remove_repeated_phrases(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
