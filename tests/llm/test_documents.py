"""Document operators against plain versions, on made-up texts with odd rows among them."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from dwellwise.llm import jaccard_join, license_scan, quality_rules, source_mix, substring_dedup
from dwellwise.llm.words import ngrams, read_texts, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, factors int, row int"


def words(rng, n):
    return [rng.choice("lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared passages, very short, long, empty and null ones."""
    rng = random.Random(1)
    passage, out = words(rng, 30), []
    for i in range(60):
        own = words(rng, rng.choice([3, 5, 8, 12, 60, 200]))
        out.append(" ".join(own))
        if i % 3 == 0:
            out.append(" ".join(own))
        if i % 4 == 0:
            changed = list(own)
            changed[rng.randrange(len(own))] = "changed"
            out.append(" \n".join(changed))
        if i % 5 == 0:
            out.append(" ".join(own[:20] + passage + own[20:]))
        if i % 6 == 0:
            out.append(" ".join(own[:-1]))
    return [*out, "", None, " \t\n", "One", "ÄÖ é ß", " ".join(words(rng, 5000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 4}" if i % 7 else None, "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def split(text):
    return (text or "").encode().split()


def shingles(text):
    w = [bytes(b + 32 if 65 <= b <= 90 else b for b in x) for x in split(text)]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates(docs, texts):
    sets, part = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = part[i], part[j]
                part = [min(a, b) if p in (a, b) else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_long_lists_lose_no_link(spark):
    rng = random.Random(4)
    base, rows = words(rng, 60), []
    for _ in range(60):
        text = list(base)
        text[rng.randrange(60)] = text[rng.randrange(60)] = "x" + str(rng.random())
        rows.append(" ".join(text))
    test_near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), rows)


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    members = spark.range(200).selectExpr("id % 2 as a", "id as b")
    groups = {}
    for r in jaccard_join._in_blocks(members).collect():
        groups.setdefault((r.a, r.low, r.high), []).append((r.own, r.b))
    assert len(groups) == 2 * 55 and max(map(len, groups.values())) < 50
    met = Counter((x, y) for (_, low, high), g in groups.items() for i, x in g for j, y in g if (i, j) == (low, high) and (low < high or x < y))
    assert len(met) == 2 * 100 * 99 // 2 and set(met.values()) == {1}
    rng = random.Random(9)
    passage, rows = words(rng, 40), []
    for i in range(40):
        own = passage + words(rng, 12 if i % 2 else 30)
        rows += [" ".join(own)] * (30 if i == 3 else 1) + [" ".join([*own[:-1], "end"])]
    test_near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), rows)


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = split(text)
        gone = set()
        for s in range(len(w) - 19):
            window = tuple(w[s : s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_factors_point_to_equal_words(docs, texts):
    for f in substring_dedup.find_factors(docs).collect():
        a, b = split(texts[f.doc_id]), split(texts[f.from_doc])
        assert a[f.start : f.start + f.length] == b[f.from_start : f.from_start + f.length]
        assert (f.from_doc, f.from_start) < (f.doc_id, f.start)


def test_a_common_phrase_makes_no_repeats(spark):
    """Made-up words around one phrase, whose hash is so small that all windows with it are compared."""
    rng = random.Random(7)
    fresh = lambda n: [f"{rng.getrandbits(40):x}" for _ in range(n)]
    pool = fresh(100_000)
    t = read_texts(pa.array([" ".join(pool)]))
    at, values = ngrams(t, word_hashes(t), 5)
    phrase = pool[at[values.argmin()] :][:5]
    rows = [(i, " ".join(fresh(15) + phrase + fresh(15))) for i in range(60_000)]
    docs = spark.createDataFrame(pa.table({"doc_id": [i for i, _ in rows], "text": [x for _, x in rows]}))
    assert substring_dedup.find_factors(docs).collect() == []


def test_quality_counts(spark):
    rows = ["a b\na b\n\nc # d", "x y z w v u t s " * 6, "é|é\n \n|", "", None, "one line\none line\none line"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality_rules.assess_documents(docs, quality_rules.corpus_references(docs)).collect()}
    for i, text in enumerate(rows):
        w = split(text)
        lines = [x for x in (text or "").split("\n") if x.split()]
        windows = Counter(tuple(w[s : s + 8]) for s in range(len(w) - 7))
        repeats = {k for s in range(len(w) - 7) if windows[tuple(w[s : s + 8])] > 1 for k in range(s, s + 8)}
        want = (len(w), sum(len(x.decode()) for x in w), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeats))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_every_language_is_ordinary(spark):
    """Made-up words: 17 languages in Latin letters with much text, one in Greek with less, one with a single text."""
    rng = random.Random(8)
    rows = []
    for name, letters, texts in [*((f"l{i}", "abcdefghijklmnop", 12) for i in range(17)), ("el", "αβγδεζηθικλμνξοπ", 10), ("ru", "абвгдежзиклмнопр", 1)]:
        own = ["".join(rng.choices(letters, k=5)) for _ in range(60)]
        rows += [(" ".join(rng.choices(own, k=150)), name) for _ in range(texts)]
    rows.append(("#$% &*| <<>> ##1 $$2 " * 3 + " ".join("".join(rng.choices("#$%&*|<>", k=5)) for _ in range(150)), "l1"))
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    references = quality_rules.corpus_references(docs)
    assert set(references.languages) == {*(f"l{i}" for i in range(17)), "el"}
    got = [r.kept for r in quality_rules.assess_documents(docs, references).orderBy("doc_id").collect()]
    assert got == [True] * (len(rows) - 1) + [False]


def test_mix_meets_targets(spark, docs):
    rows = [(i, f"s{i % 4}" if i % 11 else None, 20 + i * 7 % 300) for i in range(2000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = source_mix.source_targets(source_mix.ranked_weights(sizes))
    got = source_mix.mix_sources(sizes, targets).collect()
    assert sorted(r.doc_id for r in got) == list(range(2000))
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.01 * own[0].target
        assert max(r.copies for r in own) <= 3
    assert abs(sum({r.source: r.target for r in got}.values()) - sum(r[2] for r in rows)) < 1e-6 * sum(r[2] for r in rows)
    assert sorted(source_mix.mix_sources(sizes, targets).collect()) == sorted(got)
    odd = source_mix.text_sizes(docs)
    assert source_mix.mix_sources(odd, source_mix.source_targets(source_mix.ranked_weights(odd))).count() == docs.count()


def test_capped_targets(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 20, 2), (None, 100, 3)], "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": 740.0, "c": 60.0, None: 300.0}


def test_notices(spark):
    rows = ["some text RELEASED under the MIT License. more", "x " * 500 + license_scan.NOTICES["mit-grant"] + " y" * 500, "All rights reserved.", "released under the moon", "", None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {(r.doc_id, r.notice): r.first_word for r in license_scan.find_notices(docs).collect()}
    assert got == {(0, "mit"): 2, (1, "mit-grant"): 500, (2, "all-rights-reserved"): 0}


def test_notices_as_files_have_them(spark):
    apache = """#!/bin/sh
# Copyright 2020 Someone
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 */"""
    whole = {name: "word " * 700 + text + " word" * 700 for name, text in license_scan.NOTICES.items() if name.endswith("-text")}
    rows = [apache, gpl, "© 2020 Someone, all rights reserved", "Licensed under the “Apache License”, Version 2.0 and more", *whole.values()]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {(r.doc_id, r.notice): r.first_word for r in license_scan.find_notices(docs).collect()}
    assert got[0, "apache-2.0"] == got[0, "apache-2.0-header"] == 7
    assert got[1, "gpl-grant"] == 2 and got[2, "all-rights-reserved"] == 3 and (3, "apache-2.0") in got
    assert len(whole) == 9 and all(got[i, name] == 700 for i, name in enumerate(whole, 4))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.similar_documents(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert quality_rules.assess_documents(none, quality_rules.corpus_references(none)).count() == 0
    assert license_scan.find_notices(none).count() == 0

