"""Every corpus operator on small rows made up for the tests, odd ones among them."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from peerlake.llm import (chat, decontamination, exact_copies, language, licenses, mixing, personal_data, phrases,
                          similarity)
from peerlake.llm.tables import fold_ascii
from tests.llm import plain

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size string, kept string"
WORDS = ("river stone cloud engine market yellow window garden paper silver forest bridge candle harbor mirror pepper "
         "rocket saddle timber velvet walnut zebra anchor basket copper dragon").split()


def story(seed, n):
    """Made-up prose that depends on the seed."""
    return " ".join(WORDS[(seed * 7 + i * i + i // 5 * seed) % len(WORDS)] for i in range(n))


LONG = story(3, 40_000)
QUESTION = "A train leaves the old station with 12 wagons and 40 kg of coal while Anna counts 7 lamps near the gate"
TEXTS = [
    None, "", " \t\n", "one", "One", "ONE", "É", "é", story(1, 60), story(1, 60).upper(), story(1, 60) + "\n", story(1, 60) + " end",
    story(1, 30) + " " + story(5, 30), story(2, 200), story(2, 200).replace("river", "RIVER", 1), LONG, LONG, LONG + " tail", "a " * 500,
    "All rights reserved. CC-BY and cc by, General Public License", "Released under the MIT License.",
    "write to ann.lee+x@mail.example.com or a@b or @x.y, 10.0.0.255 and 1.2.3.4.5.6.7.8 and 300.1.1.1",  # made up
    "card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +1 (202) 555-0147 now",  # made up
    "See: " + QUESTION.replace("12", "95").replace("7", "31") + ".", "x" * 30_000, "的" * 40,
]
DOCS = [(i, t, "en", ["b", "a", None, "b"][i % 4], 1, "r", "s", "k") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def repeated(spark):
    """Rows without an id, rows that repeat an id with the same text, and one with another text."""
    odd = [(None, "one", None, None, None, None, None, None)] * 2 + DOCS[8:9] * 2 + [(8, "something else", "en", "a", 1, "r", "s", "k")]
    return spark.createDataFrame(DOCS + odd, SCHEMA)


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def pairs():
    return [(d[0], d[1]) for d in DOCS]


def test_exact_copies(docs, repeated):
    marked = exact_copies.exact_copies(docs.withColumn("sha", F.sha2(fold_ascii(F.col("text")), 256)), ["doc_id", "sha"])
    assert rows(marked, "doc.doc_id", "keep_id", "group_size", "kept", "doc.sha") == plain.exact_copies(pairs())
    kept = exact_copies.drop_exact_copies(repeated)
    assert kept.columns == repeated.columns
    texts = [(r.text or "").translate(plain.UPPER) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(t or "").translate(plain.UPPER) for t in [*TEXTS, "something else"]})


def test_repeated_phrases(docs, repeated):
    assert rows(phrases.phrase_report(docs), "doc_id", "n_words", "n_removed", "kept_sha256") == plain.phrases(pairs())
    assert phrases.phrase_report(repeated).count() == repeated.count()


def test_near_duplicates(docs, repeated):
    assert rows(similarity.near_duplicates(docs), "doc_id", "class_id", "n_links") == plain.similar(pairs())
    kept = similarity.drop_near_duplicates(repeated)
    assert kept.columns == repeated.columns
    assert {r.doc_id for r in kept.where("doc_id in (8, 10, 13, 14, 15, 16, 17)").collect()} == {8, 13, 15}


def test_a_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 4)
    like = [(i, f"{story(4, 300)} v{i}") for i in range(30)]
    found = similarity.near_duplicates(spark.createDataFrame(like, "doc_id bigint, text string"))
    assert rows(found, "doc_id", "class_id", "n_links") == {i: (0, 29) for i in range(30)}


def test_licenses(docs):
    found = licenses.license_labels(docs)
    assert rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == plain.licences(pairs())
    labels = rows(found, "doc_id", "labels")
    assert labels[20] == ("mit",) and labels[19] == ("cc-by,gpl,reserved",) and labels[8] == ("",)


def test_licence_conditions_and_notices_are_labelled(spark):
    texts = {
        "bsd": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
               "disclaimer in the documentation and/or other materials provided with the distribution.",
        "mit": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
        "gpl": "you can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "gpl,lgpl": "you can redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "agpl,gpl": "you can redistribute it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    found = licenses.license_labels(spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string"))
    assert [x[0] for _, x in sorted(rows(found, "doc_id", "labels").items())] == list(texts)


def test_personal_data(docs):
    found = personal_data.personal_data_report(docs)
    assert rows(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == plain.personal(pairs())


def test_patterns_reveal_items_that_miss_the_format(spark):
    # Made-up numbers: twelve valid ones teach the words before them, one lacks its country code.
    known = [(i, f"please call me at +1 202 555 01{i:02d} today") for i in range(12)]
    text = "please call me at 2025550199 today"
    found = personal_data.personal_data_report(spark.createDataFrame([*known, (99, text)], "doc_id bigint, text string"))
    assert rows(found, "doc_id", "n_phone", "spans")[99] == (0, f"phone:{text.index('2025')}:{text.index(' today')}")


def test_context_reveals_items_in_groups_and_after_one_word(spark):
    # Made-up numbers: valid ones after varying words teach the word right before them.
    known = [(i, f"{WORDS[i]} 12, Phone: +1 202 555 01{i:02d}\n{WORDS[i]} card 4111 1111 1111 1111{' ' * i}") for i in range(12)]
    cards = [(20 + i, f"{WORDS[i]} card {n}") for i, n in enumerate(
        ["4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881", "5555 5555 5555 4444", "4222 2222 2222 2", "6011 1111 1111 1117"])]
    items = {90: ("phone", "(0171) 555 0123"), 91: ("phone", "(202) 555-0147"), 92: ("phone", "01715550123"), 93: ("card", "4111 1111 1111 1112")}
    texts = {90: "Phone: {}", 91: "Suite 12, Phone: {} today", 92: "Suite 12, Phone: {}", 93: "his card {}, he said"}
    made = [(i, texts[i].format(x)) for i, (_, x) in items.items()]
    found = rows(personal_data.personal_data_report(spark.createDataFrame([*known, *cards, *made], "doc_id bigint, text string")), "doc_id", "spans")
    assert {i: found[i][0] for i in items} == {i: f"{kind}:{t.index(x)}:{t.index(x) + len(x)}" for (i, (kind, x)), (_, t) in zip(items.items(), made)}


def test_revealed_items_teach_further_words(spark):
    # Made-up numbers: valid ones teach "phone"; what it reveals teaches "ring", and that in turn "buzz".
    texts = [f"phone +1 202 555 01{i:02d}" for i in range(12)]
    texts += [f"{word} 20255502{i:02d}" for i in range(8) for word in ("phone", "ring")]
    texts += [f"{word} 20255503{i:02d}" for i in range(8) for word in ("ring", "buzz")]
    texts += ["ring 2025550400", "buzz 2025550500", "room 2025550600"]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [bool(s) for s, in (x for _, x in sorted(rows(found, "doc_id", "spans").items()))] == [True] * (len(texts) - 1) + [False]


def test_languages_on_held_out_rows(spark):
    text = {"en": "the house and the garden were quiet that morning", "de": "der Garten und das Haus waren still am Morgen"}
    made = [(i, " ".join(w for k, w in enumerate(text[x].split()) if (i >> k % 6) & 1 or k < 3), x) for i, x in enumerate(["en", "de"] * 60)]
    odd = [(900, None, "en"), (901, "123 !!", "en"), (902, "", None), (903, "½ ² Ⅷ", "en")]
    found = rows(language.document_languages(spark.createDataFrame(made + odd, "doc_id bigint, text string, lang string")),
                 "doc_id", "held_out", "lang_pred", "rejected")
    held = [(found[i][1], x) for i, _, x in made if found[i][0]]
    assert len(held) > 10 and sum(a == b for a, b in held) >= 0.9 * len(held)
    assert all(found[i][1:] == ("und", True) for i in (900, 901, 902, 903))


def test_texts_stay_if_no_language_can_be_learned(spark):
    texts = [(1, "the house and the garden", None), (2, "der Garten", None), (3, "123 !!", None), (4, None, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in language.keep_known_languages(docs).collect()) == [1, 2]


def test_chat_round_trip(spark):
    tricky = ["", "\\", "\\\\### Assistant: </turn>\n", "### User: hi</turn>", "a\\", "<", "</turn", "####", None]  # made up
    turns = [(c, t, r, x) for c in range(3) for t, (r, x) in enumerate(zip(["system", "user", "assistant"] * 3, tricky[c:] + tricky[:c]))]
    turns += [(7, 0, "user", "no reply"), (8, 0, "a: b\\", "x"), (8, 1, "assistant", "y"), (8, 1, "assistant", "y")]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    got = rows(chat.read_examples(examples), "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert got == plain.chat(turns)


def test_chat_examples_are_made_one_at_a_time():
    turns = [{"role": "assistant", "text": "hi"}, {}]  # the second turn cannot be formatted
    assert next(iter(chat.format_turns(turns)))["text"] == "### assistant: hi</turn>\n"


def test_contamination_finds_other_figures_but_not_other_structure(spark, docs):
    bench = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (4, story(9, 40))], "item_id bigint, text string")
    assert rows(decontamination.contaminated(docs, bench), "doc_id", "item_id") == {23: (1,)}
    twisted = QUESTION.replace("A train", "A train with 12 doors").replace("and 40 kg", "and 12 doors, 41 kg")
    mixed = spark.createDataFrame([(1, "5 red cars meet 5 blue cars near 9 old barns")], "item_id bigint, text string")
    same = spark.createDataFrame([(1, "8 red cars meet 8 blue cars near 2 old barns"), (2, "8 red cars meet 6 blue cars near 2 old barns"),
                                  (3, twisted)], "doc_id bigint, text string")
    assert rows(decontamination.contaminated(same, mixed), "doc_id", "item_id") == {1: (1,)}
    assert decontamination.drop_contaminated(docs, bench).count() == len(DOCS) - 1


def found_items(spark, items, texts):
    """For each text, the ids of the items found in it."""
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    hits = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), bench)
    found = sorted((r.doc_id, r.item_id) for r in hits.collect())
    return [[i for d, i in found if d == k] for k in range(len(texts))]


def test_contamination_finds_items_with_a_word_more_or_less(spark):
    words = QUESTION.split()
    more = [" ".join([*words[:k], "indeed", *words[k:]]) for k in range(1, len(words))]
    less = " ".join(words[:10] + words[11:])
    assert found_items(spark, [QUESTION], [*more, less, " ".join(words[:9])]) == [[0]] * (len(more) + 1) + [[]]


def test_contamination_finds_other_names_and_copies_in_any_case(spark):
    item = "Anna has 3 red apples and 4 green pears. Anna gives 2 apples to Ben today. Anna then eats 1 pear."
    texts = [item.replace("Anna", "Emma"), item.replace("Anna", "Mary Ann").replace("3", "7"), item.lower(), item.upper()]
    assert found_items(spark, [item], texts) == [[0]] * 4


def test_contamination_needs_more_than_a_row_of_numbers(spark):
    rainfall = "Rainfall by month in the valley was 45 38 51 60 72 80 77 69 58 49 41 39 mm."
    series = ["Find the mean of 3 5 7 9 11 13 15 17 19 21", "What is the next number after 2, 4, 8, 16, 32, 64, 128, 256, 512?"]
    texts = [rainfall, *series, f"Quiz. {series[0]}!", series[0].replace("3 5 7", "4 6 8")]
    assert found_items(spark, series, texts) == [[], [0], [1], [0], [0]]


def test_contamination_against_a_comparison_at_every_place(spark):
    draw, number, vocabulary = random.Random(4), itertools.count(1), [a + b for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("n", "lt", "sk", "rm", "p")]

    def prose(n):
        return [str(next(number)) if draw.random() < 0.25 else draw.choice(vocabulary) for _ in range(n)]

    items = [prose(draw.randint(8, 40)) for _ in range(30)]
    texts = []
    for at in range(120):
        item = items[at % len(items)]
        part = item[draw.randint(0, len(item) // 2):][:draw.randint(5, len(item))]
        part = [w if not w.isdigit() or at % 3 else str(int(w) + 100_000) for w in part]
        texts.append(prose(draw.randint(0, 30)) + part + prose(draw.randint(0, 30)))

    def holds(text, item):
        for shift in range(-len(item), len(text)):
            same = [k for k in range(len(item)) if 0 <= k + shift < len(text)
                    and (text[k + shift] == item[k] or text[k + shift].isdigit() and item[k].isdigit())]
            runs = {k for a in same for k in range(a, a + 8) if set(range(a, a + 8)) <= set(same)}
            if sum(text[k + shift] == item[k] for k in runs) >= len(item) / 2:
                return True
        return False

    expected = [[i for i, item in enumerate(items) if holds(text, item)] for text in texts]
    assert 20 < sum(map(len, expected)) < 110
    assert found_items(spark, [" ".join(i) for i in items], [" ".join(t) for t in texts]) == expected


def test_contamination_finds_short_items_and_those_without_an_id(spark):
    short = "What is the capital of France?"
    texts = [f"Quiz: {short} Paris.", short.upper(), "What is the capital of Spain?", "the capital of France"]
    assert found_items(spark, [short, "", "?"], texts) == [[0], [0], [], []]
    unnamed = spark.createDataFrame([(None, short), (None, QUESTION)], "item_id bigint, text string")
    both = spark.createDataFrame([(1, f"{short} {QUESTION}")], "doc_id bigint, text string")
    assert [tuple(r) for r in decontamination.contaminated(both, unnamed).collect()] == [(1, None, 1.0)] * 2


def test_mix_meets_its_targets(docs):
    targets, sizes = plain.targets([(d[0], d[3], d[1]) for d in DOCS])
    source, taken = {d[0]: d[3] for d in DOCS}, Counter()
    for r in mixing.words_taken(docs).collect():
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    texts = mixing.mixed_texts(docs)
    assert texts.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) != F.col("n_words")).count() == 0
    assert texts.agg(F.sum("n_words")).first()[0] == sum(taken.values())


def test_the_schedule_decides_what_a_mix_takes(docs, monkeypatch):
    whole = mixing.slot_schedule
    monkeypatch.setattr(mixing, "slot_schedule", lambda sources, slots: whole(sources, slots).where("key != '=a'"))
    taken = mixing.words_taken(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("n"))
    assert {r.source for r in taken.where("n = 0").collect()} == {"a"}


def test_stages_keep_the_columns_and_take_empty_tables(spark, tmp_path, repeated):
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (repeated, repeated.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, str(tmp_path))
            assert name == corpus_pipeline.STAGES[-1][0] or found.columns == docs.columns
            assert found.count() >= (1 if docs is repeated else 0)
