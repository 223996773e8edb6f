"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so that a question with other figures keeps its
template. Windows of the templates are joined by hash; then the words must agree, and what stands in a
placeholder must change consistently: one value of the item is always one value of the document. A
second template keeps names as words without regard to case, so that copies in any case are found.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from peerlake.llm.tables import text_key, without
from peerlake.session import Workspace

WINDOW, LEAST_SHARE = 8, 0.5
#: Windows of one block of the benchmark; every task holds one block's hashes (8 bytes each) at a time.
BLOCK_WINDOWS = 2_000_000
TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?\n]")
UNITS = frozenset("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ml l "
                  "litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month "
                  "months year years percent dollar dollars euro euros cent cents degree degrees".split())
NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"
#: How a window is read: names as placeholders, names as words, or all as words (items shorter than a window).
NAMED, CASELESS, LITERAL = range(3)
WINDOWS_DDL = ("array<struct<reading:int,place:int,hash:bigint,template:string,slots:array<string>,opens:array<boolean>,"
               "size:int>>")
WINDOWS = pa.list_(pa.struct([
    ("reading", pa.int32()), ("place", pa.int32()), ("hash", pa.int64()), ("template", pa.string()), ("slots", pa.list_(pa.string())),
    ("opens", pa.list_(pa.bool_())), ("size", pa.int32())]))


def canonical(text: str) -> list[tuple[list[str], dict[int, str], set[int]]]:
    """The readings of a text that have placeholders: its template, the words that these stand for by their places, and the
    places of names that open a sentence.

    Capitalised words that follow each other in a sentence are one name, wherever they stand; a unit is one only after a number.
    """
    named, named_slots, opens = [], {}, set()
    template, slots = [], {}
    begins, in_name = True, False
    for token in TOKEN.findall(text):
        word = token.casefold()
        if token.islower() and word not in UNITS:
            named.append(word)
            template.append(word)
            begins = in_name = False
            continue
        if token in ".!?\n":
            begins, in_name = True, False
            continue
        part = NUMBER if token[0].isdigit() else UNIT if word in UNITS and template and template[-1] == NUMBER else word
        if part is not word:
            slots[len(template)] = named_slots[len(named)] = word
        template.append(part)
        is_name = part is word and token[0].isupper() and not token.isupper()
        if is_name and in_name:
            named_slots[len(named) - 1] += " " + word
        else:
            if is_name:
                named_slots[len(named)] = word
                if begins:
                    opens.add(len(named))
            named.append(NAME if is_name else part)
        begins, in_name = False, is_name
    return [(named, named_slots, opens), (template, slots, set())]


def window_hashes(template: list[str], reading: int, lengths: set[int]) -> dict[int, np.ndarray]:
    """Hashes of all runs of template words, for each of the lengths (WINDOW at most)."""
    if len(template) < min(lengths):
        return {}
    ids = np.fromiter(map(xxh3_64_intdigest, template), np.uint64, len(template))
    found, total = {}, np.full(len(ids), reading, np.uint64)
    for n in range(1, min(max(lengths), len(ids)) + 1):
        total = (total[:len(ids) - n + 1] ^ ids[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        if n in lengths:
            found[n] = total.view(np.int64)
    return found


def windows(wanted: np.ndarray | None = None, short: set[int] = frozenset()):
    """A function of a text column: the windows of an item, or those of a document whose hash is in ``wanted`` (sorted).

    An item with fewer than WINDOW words is one literal window of its own length; ``short`` holds these lengths.
    """
    def of_text(text: str) -> list[dict]:
        found, readings = [], canonical(text)
        template, slots, _ = readings[CASELESS]
        lengths = short if wanted is not None else {len(template)} if 0 < len(template) < WINDOW else set()
        if lengths:
            readings.append(([slots.get(k, word) for k, word in enumerate(template)], {}, set()))
        for reading, (template, slots, opens) in enumerate(readings):
            for n, own in window_hashes(template, reading, lengths if reading == LITERAL else {WINDOW}).items():
                places = range(len(own))
                if wanted is not None:
                    at = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
                    places = np.flatnonzero(wanted[at] == own)
                    if reading == LITERAL:  # once is enough: nothing else has to agree
                        places = places[np.unique(own[places], return_index=True)[1]]
                    places = places.tolist()
                for p in places:
                    filled = [k for k in range(p, p + n) if k in slots]
                    found.append({"reading": reading, "place": p, "hash": int(own[p]), "template": " ".join(template[p:p + n]),
                                  "slots": [slots[k] for k in filled], "opens": [k in opens for k in filled], "size": len(template)})
        return found

    return F.arrow_udf(lambda texts: pa.array([of_text(t.as_py() or "") for t in texts], WINDOWS), WINDOWS_DDL)


def agreeing(matches: list[dict], values: dict[str, str]) -> tuple[list[dict], dict[str, str]]:
    """The matches that agree with the values known so far, and these with their own added.

    If a number, a unit or a name inside a sentence has two values, none agrees. Words that open a sentence
    may be no names, so where one differs only its own windows are left out.
    """
    known = dict(values)
    for m in matches:
        for a, b, opens in zip(m["item_slots"], m["slots"], m["opens"]):
            if not opens and known.setdefault(a, b) != b:
                return [], values
    opening = Counter((a, b) for m in matches for a, b, opens in zip(m["item_slots"], m["slots"], m["opens"]) if opens)
    for (a, b), _ in opening.most_common():
        known.setdefault(a, b)
    return [m for m in matches if all(known[a] == b for a, b in zip(m["item_slots"], m["slots"]))], known


def largest_share(matches: list[dict], size: int) -> float:
    """The largest share of an item's ``size`` template words that the windows of one occurrence in a document cover.

    Words put in or left out move what follows, so an occurrence is the matches of one shift and of those
    around it, by no more than the item's length. Each word counts once; a placeholder counts where the document
    has the item's own value, so that any row of numbers is not taken for another.
    """
    shifts = defaultdict(list)
    for m in sorted(matches, key=lambda m: (m["place"], m["item_place"])):
        shifts[m["place"] - m["item_place"]].append(m)
    order, best, joined = sorted(shifts, key=lambda s: (-len(shifts[s]), s)), 0, set()
    for first in order:
        if first in joined:
            continue
        values, items, places, covered, changed = {}, set(), set(), set(), set()
        near = [first, *sorted((s for s in range(first - size, first + size + 1) if s in shifts and s != first),
                               key=lambda s: (-len(shifts[s]), abs(s - first), s))]
        for shift in near:
            fresh = [m for m in shifts[shift] if m["item_place"] not in items and m["place"] not in places]
            fresh, values = agreeing(fresh, values)
            if shift == first and not fresh:
                break
            if fresh:
                joined.add(shift)
            items.update(m["item_place"] for m in fresh)
            places.update(m["place"] for m in fresh)
            for m in fresh:
                words = m["template"].split(" ")
                covered.update(range(m["item_place"], m["item_place"] + len(words)))
                if m["item_slots"] != m["slots"]:
                    filled = [m["item_place"] + k for k, word in enumerate(words) if word in PLACEHOLDERS]
                    changed.update(k for k, a, b in zip(filled, m["item_slots"], m["slots"]) if a != b)
        best = max(best, len(covered - changed))
        if best == size:
            break
    return best / size


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, work: Workspace) -> DataFrame:
    """Return (doc_id, text_key, item_id, share): items of which a document holds at least LEAST_SHARE of the
    words in one place, in runs of WINDOW template words or more and with consistent values in the placeholders.

    Items with fewer than WINDOW words are found where all their words stand in a row, in any case. Every item without an
    id is one of its own. Items without words match nothing; so do NULL texts. The benchmark is searched in blocks of
    BLOCK_WINDOWS, however large it is.
    """
    items = work.store(benchmark.select("item_id", text_key(benchmark["text"]).alias("item_key"), F.inline(windows()("text"))).distinct(),
                       "items")
    short = {r.size for r in items.where(F.col("reading") == LITERAL).select("size").distinct().collect()}
    blocks = -(-items.count() // BLOCK_WINDOWS)
    found = []
    for block in range(blocks):
        part = items.where(F.pmod("hash", F.lit(blocks)) == block).select("hash").distinct().toArrow()
        wanted = np.sort(part.column(0).to_numpy())
        if len(wanted):
            hits = docs.select("doc_id", text_key(docs["text"]).alias("text_key"), F.inline(windows(wanted, short)("text")))
            found.append(work.store(hits.drop("opens", "size"), f"hits-{block}"))
    if not found:
        return docs.select("doc_id", text_key(docs["text"]).alias("text_key"), F.lit(None).cast(benchmark.schema["item_id"].dataType)
                           .alias("item_id"), F.lit(0.0).alias("share")).where("false")
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    item = items.select("item_id", "item_key", "reading", "hash", "template", "size", "opens", F.col("place").alias("item_place"),
                        F.col("slots").alias("item_slots"))
    match = F.struct("place", "item_place", "slots", "item_slots", "opens", "template")
    pairs = (hits.join(item, ["reading", "hash", "template"]).groupBy("doc_id", "text_key", "item_id", "item_key", "reading", "size")
             .agg(F.collect_set(match).alias("matches")).where(F.size("matches") * WINDOW >= LEAST_SHARE * F.col("size")))
    share = F.arrow_udf(lambda m, n: pa.array([largest_share(x.as_py(), k) for x, k in zip(m, n.to_pylist())], pa.float64()), "double")
    unnamed = F.when(F.col("item_id").isNull(), F.col("item_key")).alias("unnamed")
    return (pairs.withColumn("share", share("matches", "size")).where(F.col("share") >= LEAST_SHARE)
            .groupBy("doc_id", "text_key", "item_id", unnamed).agg(F.max("share").alias("share")).drop("unnamed"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, share), one row per document and benchmark item found in it."""
    return benchmark_hits(docs, benchmark, Workspace(docs.sparkSession, "benchmark")).select("doc_id", "item_id", "share")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    work = Workspace(docs.sparkSession, "benchmark")
    return without(docs, work.store(benchmark_hits(docs, benchmark, work), "found"))
