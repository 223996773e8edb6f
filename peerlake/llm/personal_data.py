"""Personal data by formats and by bootstrapped contextual extraction.

Formats with a checkable shape (e-mail, IP, card and phone numbers) give seed entities. The words
before a seed, one or two of its line, are patterns; patterns and the items they precede form a graph whose scores are
raised in turn: a pattern is as good as its items, an item as good as its best pattern. Patterns that
prove reliable then reveal items of the same kind that miss the strict format.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.session import Workspace

KINDS = ("email", "ip", "card", "phone")
DIGIT = re.compile("[0-9]")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: An item that may be an entity: it holds a digit or an at sign.
ITEM = re.compile(r"[^\s]*[0-9@][^\s]*")
#: Digit groups joined by blanks, brackets and hyphens, and where such an item may end.
GROUPS = re.compile(r"(?<![\w.,:@-])[+(]*[0-9]++(?:[ \u00a0()-]{1,3}[0-9]++)+")
GROUP, GROUP_END = re.compile("[0-9]+"), re.compile(r"(?![\w@]|[.,:-][0-9])")
MOST_DIGITS = 19
BEFORE = re.compile(r"(?<!\w)(?:([^\W\d_]+)[^\w\r\n]+)?([^\W\d_]+)[^\w\r\n]*\Z")
LOOKBACK = 80

ROUNDS, LEAST_SEEDS, LEAST_SCORE = 3, 5, 0.8
#: What a revealed item is worth as a seed, for each step that it is away from a strict format.
FADE = 0.95

SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
CANDIDATE = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()),
                       ("item", pa.string()), ("seed", pa.bool_())])
FOUND = pa.struct([("spans", pa.list_(SPAN)), ("candidates", pa.list_(CANDIDATE))])
FOUND_DDL = ("struct<spans:array<struct<kind:int,start:bigint,end:bigint>>,candidates:array<struct<kind:int,"
             "start:bigint,end:bigint,pattern:string,item:string,seed:boolean>>>")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    odd = sum(map(int, number[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches: the part before an at sign reaches back as far as it can."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
            free = match.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def formatted(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything in a strict format, by start and kind."""
    found = [(0, *x) for x in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text) if 12 <= len(d := digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[1], x[0]))


def loose_kind(item: str) -> int | None:
    """The kind that an item resembles without keeping to its format."""
    if "@" in item:
        return 0
    n = len(digits(item))
    if item.count(".") == 3 and n <= 12:
        return 1
    return 2 if 12 <= n <= 19 else 3 if 7 <= n <= 11 else None


def patterns_before(text: str, start: int) -> list[str]:
    """The word before an item and the two words before it, as far as they stand in its line."""
    match = BEFORE.search(text, max(0, start - LOOKBACK), start)
    if not match:
        return []
    return [match[2].lower()] + ([f"{match[1]} {match[2]}".lower()] if match[1] else [])


def grouped(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of items made of digit groups: for each kind the longest that begins a row of groups."""
    found = []
    for m in GROUPS.finditer(text):
        longest, n = {}, 0
        for group in GROUP.finditer(text, m.start(), m.end()):
            n += len(group[0])
            if n > MOST_DIGITS:
                break
            if GROUP_END.match(text, group.end()) and (kind := loose_kind(text[m.start():group.end()])) is not None:
                longest[kind] = group.end()
        for kind, end in longest.items():
            start = m.start() if ")" in text[m.start():end] else m.start() + text[m.start():end].count("(")
            found.append((kind, start, end))
    return found


def scan(text: str | None) -> dict:
    text = text or ""
    if "@" not in text and not DIGIT.search(text):
        return {"spans": [], "candidates": []}
    spans = formatted(text)
    seen = [(kind, start, end, True) for kind, start, end in spans]
    ordered = sorted((start, end) for _, start, end in spans)

    def outside(taken: list[tuple[int, int]], items):
        """The (start, end, kind) items that touch nothing in ``taken``; both are sorted."""
        at = 0
        for start, end, kind in items:
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                yield start, end, kind

    rows = list(outside(ordered, sorted((start, end, kind) for kind, start, end in grouped(text))))
    seen += [(kind, start, end, False) for start, end, kind in rows]
    taken = sorted([*ordered, *((start, end) for start, end, _ in rows)])
    for first, last, _ in outside(taken, ((*m.span(), None) for m in ITEM.finditer(text))):
        core = text[first:last].strip(".,;:!?()[]{}<>\"'")
        start = first + text[first:last].find(core)
        if core and (kind := loose_kind(core)) is not None:
            seen.append((kind, start, start + len(core), False))
    candidates = [{"kind": k, "start": s, "end": e, "pattern": p, "item": text[s:e].lower(), "seed": seed}
                  for k, s, e, seed in seen for p in patterns_before(text, s)]
    return {"spans": [{"kind": k, "start": s, "end": e} for k, s, e in spans], "candidates": candidates}


def scored_patterns(edges: DataFrame, work: Workspace, step: int) -> DataFrame:
    """(kind, pattern, score, seeds) from (kind, pattern, item, known), where ``known`` is an item's score if it has one:
    the average of a pattern's items, the others counting as much as the best pattern before them."""
    patterns = edges.groupBy("kind", "pattern").agg(F.avg(F.coalesce("known", F.lit(0.0))).alias("score"), F.count("known").alias("seeds"))
    for k in range(1, ROUNDS):
        patterns = work.store(patterns.where(F.col("seeds") > 0), f"patterns-{step}-{k}")
        items = (edges.join(patterns, ["kind", "pattern"]).groupBy("kind", "item")
                 .agg(F.max(F.coalesce("known", "score")).alias("item_score")))
        patterns = edges.join(items, ["kind", "item"], "left").groupBy("kind", "pattern").agg(
            F.avg(F.coalesce("item_score", F.lit(0.0))).alias("score"), F.count("known").alias("seeds"))
    return patterns


def reliable_patterns(candidates: DataFrame, work: Workspace) -> DataFrame:
    """Score (kind, pattern, item, seed) rows and return the (kind, pattern) worth trusting: at least
    LEAST_SEEDS different seeds follow it, and its items score LEAST_SCORE on average.

    Items that a trusted pattern reveals are seeds of the next step and can make further patterns trusted. At
    each step they count for less, until they could carry no pattern alone."""
    edges = work.store(candidates.groupBy("kind", "pattern", "item").agg(F.max(F.when(F.col("seed"), 1.0)).alias("known")), "edges-0")
    trusted, step = [], 0
    while True:
        trusted.append(work.store(scored_patterns(edges, work, step).where(
            (F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE)).select("kind", "pattern"), f"trusted-{step}"))
        step += 1
        revealed = edges.where("known is null").join(trusted[-1], ["kind", "pattern"]).select("kind", "item", F.lit(FADE ** step).alias("worth")).distinct()
        if FADE ** step < LEAST_SCORE or revealed.isEmpty():
            break
        edges = work.store(edges.join(revealed, ["kind", "item"], "left").select(
            "kind", "pattern", "item", F.coalesce("known", "worth").alias("known")), f"edges-{step}")
    found = trusted[0]
    for more in trusted[1:]:
        found = found.unionByName(more)
    return found.distinct()


def personal_data(docs: DataFrame) -> DataFrame:
    """Return (doc_id, spans, added) for every row: spans in a strict format, and those that only
    their context gives away. Spans are structs of kind (an index into KINDS), start and end in code
    points, end exclusive, sorted by start and kind. NULL texts are empty."""
    finder = F.arrow_udf(lambda texts: pa.array([scan(t.as_py()) for t in texts], FOUND), FOUND_DDL)
    work = Workspace(docs.sparkSession, "personal-data")
    found = work.store(docs.select("doc_id", finder("text").alias("x"))
                       .select("doc_id", F.monotonically_increasing_id().alias("row"), "x.*"), "found")
    candidates = found.select("row", F.inline("candidates"))
    trusted = reliable_patterns(candidates, work)
    longest = (candidates.where(~F.col("seed")).join(trusted, ["kind", "pattern"], "left_semi").groupBy("row", "start")
               .agg(F.max(F.struct("end", "kind")).alias("x")).select("row", "start", "x.*"))
    added = (longest.groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added")))
    added = added.select("row", F.transform("added", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"),
                                                                        x["end"].alias("end"))).alias("added"))
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    return found.join(added, "row", "left").select("doc_id", "spans", F.coalesce("added", none).alias("added"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document with counts per kind and all spans written as kind:start:end."""
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("a"), x["kind"].alias("b"), x["end"].alias("c"))))
        return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", F.get(names, x["b"]), x["a"], x["c"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return personal_data(docs).select(
        "doc_id", *map(count, range(len(KINDS))), F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
        written(F.concat("spans", "added")).alias("spans"))
