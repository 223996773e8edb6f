"""Licence scan with a generalised suffix automaton over licence texts.

Templates are short notices and the paragraphs of whole licence texts. The automaton knows every run of words that occurs in one. A file streams through it once,
which gives the longest known run ending at each word; long runs of one template that follow each
other are chained into spans, and a span that covers enough of the template names its licence.
"""

from __future__ import annotations

import re
from bisect import bisect
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Phrases that count wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of public licences and their usual notices.
NOTICES = {
    "agpl": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
              "This work is licensed under the Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights"],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "lgpl": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: Files of whole licence texts and their labels. A paragraph that several have belongs to the first.
TEXTS = {"mit": "mit", "isc": "isc", "bsd": "bsd", "apache-2.0": "apache-2.0", "gpl-3": "gpl", "gpl-2": "gpl", "lgpl-3": "lgpl",
         "lgpl-2.1": "lgpl", "mpl-2.0": "mpl-2.0", "cc0": "cc0", "unlicense": "unlicense", "bsl-1.0": "bsl-1.0", "zlib": "zlib"}
#: Shorter paragraphs are headings and the like, which stand in other texts too.
LEAST_PARAGRAPH = 10
LEAST_RUN, LARGEST_GAP, LEAST_COVER = 3, 6, 0.8

FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])))])
FOUND_DDL = ("struct<n_words:bigint,phrases:array<struct<label:string,start:bigint>>,"
             "spans:array<struct<label:string,start:bigint,end:bigint,cover:double>>>")


def split_words(text: str | None) -> list[str]:
    """Words of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    return WORD.findall((text or "").encode().lower().decode())


def licence_paragraphs() -> dict[str, list[str]]:
    """Every paragraph and numbered clause of the licence texts, by label."""
    templates, seen = {}, set()
    for name, label in TEXTS.items():
        text = (Path(__file__).parent / "licence_texts" / f"{name}.txt").read_text("utf-8")
        for paragraph in re.split(r"\n\s*\n|\n(?=\s*[0-9]+\.\s)", text):
            words = tuple(split_words(paragraph))
            if len(words) >= LEAST_PARAGRAPH and words not in seen:
                seen.add(words)
                templates.setdefault(label, []).append(paragraph)
    return templates


def best_spans(spans: list[dict]) -> list[dict]:
    """Of spans that share words, the one that has most words of its template; licences resemble each other."""
    starts, kept = [], []
    for span in sorted(spans, key=lambda x: (-x["words"], -x["cover"], x["start"], x["label"])):
        at = bisect(starts, span["start"])
        if (at and kept[at - 1]["end"] > span["start"]) or (at < len(kept) and kept[at]["start"] < span["end"]):
            continue
        starts.insert(at, span["start"])
        kept.insert(at, span)
    return [{k: x[k] for k in ("label", "start", "end", "cover")} for x in kept]


class LicenceAutomaton:
    """Suffix automaton over several word sequences."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (template, position of its last word)
        self.labels, self.sizes = [], []
        for label, texts in templates.items():
            for text in texts:
                self._add(split_words(text), label)
        spelt = {tuple(split_words(p)): label for p, label in phrases.items()}
        for words, label in spelt.items():
            self._add(list(words), label)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state] if self.link[state] > 0 else set()
        marks = {}
        for words, label in spelt.items():
            state = 0
            for word in words:
                state = self.next[state][word]
            marks[state] = (label, len(words))
        self.phrases = [self._marked(state, marks) for state in range(len(self.next))]

    def _marked(self, state: int, marks: dict) -> list[tuple[str, int]]:
        found = []
        while state > 0:
            if state in marks:
                found.append(marks[state])
            state = self.link[state]
        return found

    def _state(self, length: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state of the longest string of ``state`` followed by ``word``, cut off its own if it has longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, words: list[str], label: str) -> None:
        template, last = len(self.labels), 0
        self.labels.append(label)
        self.sizes.append(len(words))
        for place, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                self.link[new] = self._split(state, word) if state >= 0 else 0
                last = new
            self.ends[last].add((template, place))

    def scan(self, words: list[str]) -> dict:
        """Where phrases stand, and the spans of words that cover a template."""
        edges, link, lengths, phrases = self.next, self.link, self.length, self.phrases
        state = size = 0
        places, runs = [], []
        for i, word in enumerate(words):
            to = edges[state].get(word)
            if to is None and state:
                if size >= LEAST_RUN:
                    runs.append((i - size, size, state))
                while to is None and state:
                    state = link[state]
                    size = lengths[state]
                    to = edges[state].get(word)
            if to is None:
                continue
            state, size = to, size + 1
            if phrases[state]:
                places += [(label, i + 1 - n) for label, n in phrases[state] if n <= size]
        if size >= LEAST_RUN:
            runs.append((len(words) - size, size, state))
        return {"n_words": len(words), "phrases": [{"label": a, "start": b} for a, b in places], "spans": self._chain(runs)}

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Join runs that follow each other both in the file and in a template."""
        open_spans: dict[int, list] = {}  # by template: start, end, end in the template, words covered
        spans = []

        def close(template: int) -> None:
            start, end, _, covered = open_spans.pop(template)
            if covered >= LEAST_COVER * self.sizes[template]:
                spans.append({"label": self.labels[template], "start": start, "end": end,
                              "cover": covered / self.sizes[template], "words": covered})

        for start, size, state in runs:
            for template, place in sorted(self.ends[state]):
                span = open_spans.get(template)
                if span and start + size > span[1] and start - span[1] <= LARGEST_GAP and place > span[2]:
                    fresh = min(start + size - max(span[1], start), place - span[2])
                    span[1:] = [start + size, place, span[3] + fresh]
                elif not span or start - span[1] > LARGEST_GAP or size > span[3]:
                    if span:
                        close(template)
                    open_spans[template] = [start, start + size, place, size]
        for template in list(open_spans):
            close(template)
        return sorted(spans, key=lambda x: (x["start"], x["label"]))


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Return (doc_id, n_words, phrases, spans) for every row: all places of the phrases and the spans
    that cover a template, counted in words from 0. NULL texts have no words. Templates are the notices and
    the paragraphs of the licence texts unless others are given."""
    notices = LicenceAutomaton(phrases, NOTICES if templates is None else templates)
    # Apart from the notices, as the longest known run would hide a notice that stands inside a paragraph.
    paragraphs = LicenceAutomaton({}, licence_paragraphs() if templates is None else {})

    def of_words(words: list[str]) -> dict:
        found = notices.scan(words)
        return found | {"spans": best_spans(found["spans"] + paragraphs.scan(words)["spans"])}

    @F.arrow_udf(FOUND_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([of_words(split_words(t.as_py())) for t in texts], FOUND)

    return docs.select("doc_id", scan("text").alias("x")).select("doc_id", "x.*")


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the phrases' places and labels, all labels, and how much of a
    licence text its best span covers (1 where a phrase stands)."""
    def names(column: str):
        return F.transform(column, lambda x: x["label"])

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("phrases", lambda x: x["start"])
    cover = F.coalesce(F.array_max(F.transform("spans", lambda x: x["cover"])), F.lit(0.0))
    return license_scan(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(names("phrases")).alias("base_labels"), listed(F.concat(names("phrases"), names("spans"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(cover, F.lit(1.0))).alias("score"))
