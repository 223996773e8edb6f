"""The corpus jobs' results worked out row by row in plain Python, for comparison."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from math import log10

SPACE = " \t\n\v\f\r"
UPPER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def part(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").translate(UPPER)].append(doc_id)
    return {d: (max(g), len(g), d == max(g), sha(t)) for t, g in groups.items() for d in g}


def phrases(docs, n=13):
    owner, out = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        w = words(text)
        gone = set()
        for i in range(len(w) - n + 1):
            if owner.setdefault(tuple(w[i:i + n]), doc_id) < doc_id:
                gone |= set(range(i, i + n))
        out[doc_id] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def chat(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((turn, role, text or ""))
    out = {}
    for conv_id, turns in talks.items():
        turns.sort()
        loss = "".join(t for _, r, t in turns if r == "assistant")
        out[conv_id] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(loss), sha(loss))
    return out


def licences(docs):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    out = {}
    for doc_id, text in docs:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        at = [(i, label) for p, label in phrases.items() for i in range(len(w)) if tuple(w[i:i + len(p)]) == p]
        starts = [i for i, _ in at]
        out[doc_id] = (len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))
    return out


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def personal(docs):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    out = {}
    for doc_id, text in docs:
        found = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
        counts = Counter(k for _, k, _ in found)
        spans = ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(found))
        out[doc_id] = (*(counts[k] for k in range(4)), sha(spans))
    return out


def unigrams(docs):
    counts = Counter()
    for doc_id, text in docs:
        if part(doc_id, 7) != 2:
            counts.update([*words((text or "").translate(UPPER)), "\n"])
    n, v = sum(counts.values()), len(counts)
    out = {}
    for doc_id, text in docs:
        tokens = [*words((text or "").translate(UPPER)), "\n"]
        out[doc_id] = (part(doc_id, 7) == 2, len(tokens), sum(counts[t] > 0 for t in tokens), n,
                       sum(log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
    return out


def targets(docs, weights=(3, 1, 2)):
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            return out | share, sizes
        for s in full:
            out[s] = 2.0 * sizes[s]
            left -= out[s]
        open_ -= full


def shingles(text):
    w = [x.translate(UPPER) for x in words(text)]
    return frozenset(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else frozenset()


def similar(docs, threshold=0.8):
    """Classes and numbers of links, by comparing all sets that share a shingle."""
    sets = defaultdict(list)
    for doc_id, text in docs:
        s = shingles(text)
        sets[s or doc_id].append(doc_id)
    names = list(sets)
    root = list(range(len(names)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders, links = defaultdict(list), Counter()
    for i, s in enumerate(names):
        if isinstance(s, frozenset):
            common = Counter(j for x in s for j in holders[x])
            for j, n in common.items():
                if n >= threshold * (len(s) + len(names[j]) - n):
                    links[i] += 1
                    links[j] += 1
                    root[top(i)] = top(j)
            for x in s:
                holders[x].append(i)
    least = {}
    for i, s in enumerate(names):
        least[top(i)] = min(least.get(top(i), sets[s][0]), *sets[s])
    return {d: (least[top(i)], links[i]) for i, s in enumerate(names) for d in sets[s]}
