"""Corpus operators against brute force on small made-up texts with odd rows."""

import base64
import hashlib
import itertools
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weekpanel.llm import near_duplicates as near_duplicates_module
from weekpanel.llm import language_id, licenses, mixing, perplexity_rules, quality_classifier, suffix_tree, token_counts, web_archive
from weekpanel.llm.decontamination import contamination
from weekpanel.llm.graph import components
from weekpanel.llm.near_duplicates import near_duplicates
from weekpanel.llm.perplexity_rules import document_rules
from weekpanel.llm.text import slices

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
ODD = [None, "", " \n\t ", "one", "é", "THE the THE", "\U0001f600 \U0001f600"]


def prose(rng, n, words=tuple("alpha beta gamma delta omega river stone cloud".split())):
    return " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose with copies, near copies and repeated rows, then texts that are hardly texts."""
    rng = random.Random(1)
    texts = [prose(rng, rng.choice([6, 40, 150])) for _ in range(40)]
    for k in range(12):
        near = texts[k % 3 + 5].split()
        near[rng.randrange(len(near))] = f"changed{k}"
        texts += [" ".join(near), texts[k % 4].upper()]
    texts += ODD + [prose(rng, 9000)]
    out = [(i, text, ["en", "fr", None][i % 3], ["a", "b", None, "ab"][i % 4], "clash") for i, text in enumerate(texts)]
    return out + out[:1]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(sets):
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates(docs, rows, empty):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = smallest_linked(sets)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) and len(set(group.values())) < len(group)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_pages_with_a_common_footer_are_not_all_compared(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates_module, "SHARED", 1)
    rng = random.Random(3)
    footer = prose(rng, 60)
    texts = [f"{prose(rng, 60)} {footer}" for _ in range(80)]
    for k in range(24):  # two groups of near copies, each a little further from the last
        near = (texts[k % 2] if k < 2 else texts[-2]).split()
        near[rng.randrange(60)] = f"changed{k}"
        texts.append(" ".join(near))
    sets = {i: shingles(text) for i, text in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    sketched = near_duplicates_module.sketches(docs)
    together = docs.select("id", F.lit(0).cast("long").alias("cluster"))
    found = near_duplicates_module.linked_components(docs, sketched, together, f"{scratch}/footers")
    assert {r.id: r.component for r in found.collect()} == {i: g for i, g in smallest_linked(sets).items() if i != g}
    rare = spark.read.parquet(f"{scratch}/footers/rare").where("id < 80")
    assert rare.where("short").groupBy("shingle").count().where("count > 10").count() == 0


def test_near_copies_that_differ_too_much_do_not_meet(spark):
    # One made-up text in versions with one or six changed words; only those with one are linked.
    rng = random.Random(5)
    base, texts = prose(rng, 150).split(), []
    for k in range(120):
        changed = list(base)
        for at in rng.sample(range(5, 145, 10), 1 + k % 2 * 5):
            changed[at] = f"changed{k}x{at}"
        texts.append(" ".join(changed))
    sets = [shingles(text) for text in texts]
    linked = {(b, a) for a, b in itertools.combinations(range(120), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    numbers = {s: i for i, s in enumerate(sorted(set().union(*sets)))}
    full = spark.createDataFrame([(i, [numbers[x] for x in s]) for i, s in enumerate(sets)], "id long, shingles array<long>")
    rare = near_duplicates_module.rare_shingles(full, 75)
    nobody = spark.createDataFrame([], "id long, label long")
    met = {(r.a, r.b) for r in near_duplicates_module._meetings(rare, nobody, 75, False).collect()}
    assert len(linked) == 60 * 59 // 2 and met == linked


def test_links_of_a_large_component_are_soon_few(spark, scratch):
    # 500 ids with links to half of the same 12 others each, and a chain.
    rng = random.Random(6)
    links = [(i, other) for i in range(12, 512) for other in rng.sample(range(12), 6)]
    links += [(i, i + 1) for i in range(600, 640)]
    found = components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/links")
    assert {r.id: r.component for r in found.collect()} == dict.fromkeys(range(1, 512), 0) | dict.fromkeys(range(601, 641), 600)
    written = {name: spark.read.parquet(f"{scratch}/links/{name}").count() for name in os.listdir(f"{scratch}/links")}
    assert written.pop("step-0") == len(links) and max(written.values()) < 700


def test_contamination(spark, docs, rows, empty):
    long = next(r[1] for r in rows if r[1] and len(r[1].split()) == 150).split()
    items = [(1, " ".join(long[20:35]).upper()), (2, "one"), (3, None), (4, "..."), (10, " ".join(long[25:40])), (5, "no such words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for i, text, *_ in rows:
        words, hit, found = (text or "").lower().replace("\U0001f600", "xé").split(), set(), set()
        for item, passage in items:
            own = (passage or "").lower().replace(".", " ").split()
            for a in range(max(0, len(own) - 9) if len(own) > 10 else 0, -1, -1):
                window = own[a : a + 10]
                for at in range(len(words) - len(window) + 1) if window else ():
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        want[i] = (len(words), len(hit), sorted(found))
    got = contamination(docs, benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    assert got.count() == len(rows) and any(n for _, n, _ in want.values())
    assert contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert contamination(empty, benchmark).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r[0], len((r[1] or "").encode().split())) for r in rows)
    assert all(r.taken <= 3 * r.size for r in got)
    source = {r[0]: r[3] for r in rows}
    by_source = {s: [r for r in got if source[r.doc_id] == s] for s in ("a", "b", "ab", None)}
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r.size for r in got))
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=mixing.BLOCK_WORDS * 3)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    pieces = mixing.mixed_texts(docs).collect()
    assert sum(len(p.text.encode().split()) for p in pieces) == pytest.approx(sum(r.taken for r in got), rel=0.1)
    assert mixing.mix_sources(empty).count() == 0


def test_rules(docs, rows, empty):
    got = {r.doc_id: r for r in document_rules(docs).collect()}
    for i, text, *_ in rows:
        words = [w for w in (text or "").encode().split()]
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert got[i].base_failed or len(words) >= 20
    repeated = empty.sparkSession.createDataFrame([(1, "a b c d e f g h\na b c d e f g h\n\n\nz # <", "en")], "doc_id long, text string, lang string")
    one = document_rules(repeated).first()
    assert (one.n_repeat_words, one.n_dup_lines, one.n_symbols, one.kept) == (16, 1, 2, False)
    assert document_rules(empty).count() == 0


def test_bands_reject_random_letters(spark):
    """Real words stay and random letters go, in each alphabet. All texts are made up for the test."""
    rng = random.Random(8)
    words = {
        "en": "the river runs past an old stone house where people sit and talk about their work every evening".split(),
        "ru": "река течёт мимо старого каменного дома где люди сидят и говорят о своей работе каждый вечер".split(),
        "el": "το ποτάμι περνά δίπλα από ένα παλιό πέτρινο σπίτι όπου κάθονται και μιλούν για τη δουλειά τους".split(),
    }
    texts = [(lang, " ".join(rng.choices(own, k=rng.randrange(60, 200)))) for lang, own in words.items() for _ in range(80)]
    good = len(texts)
    for lang, own in words.items():
        letters = sorted(set("".join(own)))
        texts += [(lang, " ".join("".join(rng.choices(letters, k=len(w))) for w in rng.choices(own, k=100))) for _ in range(4)]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in document_rules(docs).collect()}
    assert not any(r.base_failed for r in got.values() if r.doc_id >= good)
    assert not any(got[i].kept for i in range(good, len(texts)))
    passing = [i for i in range(good) if not got[i].base_failed]
    assert passing and sum(got[i].kept for i in passing) >= 0.98 * len(passing)


def kneser_ney(counts):
    """Probability of the last character of any n-gram, from the counts of those of one length."""
    length = len(next(iter(counts)))
    c = [sum(n == k for n in counts.values()) or 1 for k in (1, 2, 3, 4)]
    y = c[0] / (c[0] + 2 * c[1])
    off = [min(max(k - (k + 1) * y * c[k] / c[k - 1], 0.1), 0.9 * k) for k in (1, 2, 3)]
    total, passed = Counter(), Counter()
    for gram, n in counts.items():
        total[gram[:-1]] += n
        passed[gram[:-1]] += off[min(n, 3) - 1]
    shorter = kneser_ney(Counter(gram[1:] for gram in counts)) if length > 1 else lambda _: 1 / 0x110000

    def p(gram):
        if gram[:-1] not in total:
            return shorter(gram[1:])
        n = counts.get(gram, 0)
        return ((n - off[min(n, 3) - 1] if n else 0) + passed[gram[:-1]] * shorter(gram[1:])) / total[gram[:-1]]

    return p


def test_estimates_are_probabilities(spark, scratch):
    rng = random.Random(9)
    letters = "abc d\u00e9\u0436\u6c34\U0001f600"
    texts = ["".join(rng.choices(letters, k=400)) for _ in range(20)]
    counts = Counter(text[i : i + 4] for text in texts for i in range(397))
    p = kneser_ney(counts)
    for context in [*sorted(counts)[::100], "zzz!"]:
        unseen = p(context[:3] + "?") * (0x110000 - len(letters))
        assert sum(p(context[:3] + x) for x in letters) + unseen == pytest.approx(1, abs=1e-6)
    counted = perplexity_rules.count_grams(spark.createDataFrame([(x,) for x in texts], "text string"))
    rows = counted.join(perplexity_rules.fit(counted, scratch).drop("n"), "key").collect()
    got = {chr(r["first"]) + "".join(chr(r.rest >> 21 * k & 0x1FFFFF) for k in (2, 1, 0)): (r.n, math.exp(r.log_p)) for r in rows}
    assert got == {gram: (n, pytest.approx(p(gram), rel=1e-9)) for gram, n in counts.items()}


def test_characters_are_told_apart(spark, monkeypatch):
    """Texts of the same words in other characters are not alike. All texts are made up for the test."""
    rng = random.Random(10)
    words = "山川 木水 火土 日月 星天 雨雪 花草 鳥魚".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(60, 200))) for _ in range(80)]
    # 33 code points further on each.
    garbled = [" ".join("".join(chr(ord(c) + 33 * rng.randrange(1, 60)) for c in w) for w in rng.choices(words, k=100)) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts + garbled)), "doc_id long, text string").withColumn("lang", F.lit("zh"))
    got = {r.doc_id: r for r in document_rules(docs).collect()}
    assert not any(got[i].kept or got[i].base_failed for i in range(80, 84))
    monkeypatch.setattr(perplexity_rules, "BROADCAST_ROWS", 20)
    for r in document_rules(docs).collect():
        assert r.log_perplexity == pytest.approx(got[r.doc_id].log_perplexity, abs=1e-5)


def test_quality_is_learned(spark, empty):
    rng = random.Random(2)
    texts = [(i, prose(rng, 60) if i % 2 else " ".join(w + "###" for w in prose(rng, 60).upper().split())) for i in range(300)] + [(900 + k, t) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, "clash") for i in range(200)] + [(5000, None, "")], "doc_id long, quality int, text string")
    model = quality_classifier.train(docs, labels.select("doc_id", "quality"), F.lit(True))
    got = {r.doc_id: r for r in quality_classifier.score_quality(docs, model).collect()}
    assert len(got) == len(texts) and all(got[i].predicted == i % 2 for i in range(200, 300))
    unlearned = quality_classifier.train(docs, labels.limit(0), F.lit(True))
    assert {r.score for r in quality_classifier.score_quality(docs, unlearned).collect()} == {0.5}


def test_language_is_learned(spark, empty):
    rng = random.Random(3)
    words = {"en": ("the", "thing", "with", "would"), "fr": ("été", "que", "oiseau", "leçon")}
    texts = [(i, prose(rng, 30, words[lang]), lang) for i, lang in enumerate(["en", "fr"] * 60)]
    docs = spark.createDataFrame(texts + [(900 + k, t, None) for k, t in enumerate([*ODD, "12 + 3"])], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs.where("doc_id < 80"))).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in texts)
    assert [got[i].lang_pred for i in (900, 901, 902, 907)] == ["und"] * 4
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(empty)).collect()} == {"und"}


def test_language_sample_has_the_lowest_hashes(spark, empty):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('word ', id) as text", "if(id % 9 = 0, 'fr', if(id % 9 = 1, null, 'en')) as lang")
    docs = docs.union(spark.createDataFrame([(None, "no id", "en"), (9001, None, "de"), (9002, "", "de")], "doc_id long, text string, lang string"))
    by_lang = {}
    for r in docs.where("lang is not null and doc_id is not null").select("lang", F.xxhash64("doc_id").alias("h"), "doc_id").collect():
        by_lang.setdefault(r.lang, []).append((r.h, r.doc_id))
    want = {(lang, i) for lang, own in by_lang.items() for _, i in sorted(own)[:50]}
    assert sorted((r.lang, r.doc_id) for r in language_id.sample(docs, 50).collect()) == sorted(want)
    assert language_id.sample(empty, 50).count() == 0


def test_suffix_tree_beats_word_frequencies(spark, empty):
    # After each word one of two others follows, which single frequencies cannot tell.
    rng, texts = random.Random(4), []
    for i in range(400):
        at = rng.randrange(40)
        words = [at := (at * 3 + rng.randrange(2)) % 40 for _ in range(50)]
        texts.append((i, " ".join(f"w{w}" for w in words)))
    docs = spark.createDataFrame(texts + [(900 + k, t) for k, t in enumerate(ODD)], "doc_id long, text string")
    got = suffix_tree.score_texts(docs, F.col("doc_id") < 300).where("doc_id >= 300").collect()
    assert len(got) == 100 + len(ODD) and all(r.train_tokens == 300 * 51 for r in got)
    assert all(r.n_tokens == r.n_known == 51 and r.score > r.base_score + 20 for r in got if r.doc_id < 400)
    assert {r.n_tokens for r in got if r.doc_id in (900, 901, 902)} == {1}
    assert suffix_tree.score_texts(empty, F.lit(True)).count() == 0


def test_base_scores_equal_brute_force(docs, rows):
    texts = [(i, (text or "").encode().lower().split()) for i, text, *_ in rows]
    counts = Counter(w for i, words in texts if i % 3 for w in [*words, None])
    total, distinct = sum(counts.values()), len(counts)
    want = {}
    for i, words in texts:
        tokens = [*words, None]
        want[i] = (len(tokens), sum(w in counts for w in tokens), sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
    for r in suffix_tree.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], total)
        assert r.base_score == pytest.approx(want[r.doc_id][2]) and r.score < 0


def test_suffix_tree_keeps_rare_contexts(spark, monkeypatch):
    # Each of 11,000 words has one successor and is less than one in 10,000 tokens.
    n = 11_000
    texts = [(i, " ".join(f"w{(at + k) % n}" for k in range(50))) for i, at in enumerate(range(0, 37 * 6000, 37))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") < 5900).where("doc_id >= 5900").collect()}
    assert len(got) == 100 and all(r.score > r.base_score + 100 for r in got.values())
    # What is joined instead of broadcast scores the same.
    monkeypatch.setattr(suffix_tree, "BROADCAST_ROWS", 0)
    again = suffix_tree.score_texts(docs, F.col("doc_id") < 5900).where("doc_id >= 5900").collect()
    assert all(r.score == pytest.approx(got[r.doc_id].score) and r.n_known == got[r.doc_id].n_known for r in again)


def test_frequent_sequences_are_counted_exactly(spark, monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefgh", [30, 20, 10, 5, 3, 2, 1, 1], k=rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    vocabulary = suffix_tree.count_words(docs)
    words = np.sort(vocabulary.toPandas()["key"].to_numpy().view(np.uint64))
    everything = np.full(1, 2**64 - 1, np.uint64)
    monkeypatch.setattr(suffix_tree, "PENDING", 500)  # tasks send many times
    for length in (1, 2, 4):
        want = Counter()
        for t in texts:
            tokens = ["", *t.split(), ""]
            want.update(tuple(tokens[i : i + length + 1]) for i in range(len(tokens) - length))
        # With half of the words unnumbered, their sequences are sent as hashes.
        for numbered in (words, words[::2]):
            shared = [spark.sparkContext.broadcast(x) for x in (numbered, (everything, everything))]
            got = suffix_tree.count_sequences(docs, length, 4, *shared).collect()
            assert sorted(r.n for r in got) == sorted(n for n in want.values() if n >= suffix_tree.NEXT_COUNT)
            assert len({r.key for r in got}) == len(got) and len({r.before for r in got}) <= len(got)


def test_sieves_let_few_other_keys_pass(spark):
    keys = np.random.default_rng(3).integers(0, 2**64, 130_000, dtype=np.uint64)
    own, others = keys[:30_000], keys[30_000:]
    local = suffix_tree.local_sieve(own)
    assert np.array_equal(local, suffix_tree.sieve(spark.createDataFrame(pd.DataFrame({"key": own.view(np.int64)}))))
    assert suffix_tree.passes(local, own).all() and suffix_tree.passes(local, others).mean() < 0.02


def test_scoring_leaves_no_shuffle_files(spark):
    def shuffle_files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {x for x in found.split("\n") if "/shuffle_" in x}

    docs = spark.createDataFrame([(i, f"a b c {i % 7} " * 20) for i in range(100)], "doc_id long, text string")
    before = shuffle_files()
    scored = suffix_tree.score_texts(docs, F.lit(True))
    until = time.monotonic() + 20  # Spark removes them in the background
    while (left := shuffle_files() - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left and scored.count() == 100
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_licenses(spark, empty):
    texts = ["x " * 30 + "Licensed under the APACHE License - version 2.0!", "é Released under the MIT License. Licensed under CC BY-NC 4.0.", "the licence is unclear", None, ""]
    texts.append("This work is licensed under the GNU General Public License, version 3")
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [["Apache-2.0"], ["CC-BY-NC-4.0", "MIT"], [], [], [], ["GPL-3.0-only"]]
    first = got[1].notices[0]
    assert texts[1].encode()[first.first : first.last].decode() == "Released under the MIT License"
    assert licenses.scan_licenses(empty).count() == 0


def test_usual_licence_wordings(spark):
    gnu = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY"""
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    want = {
        gnu.format("program", ":", "", ",", 3): ["GPL-3.0-or-later"],
        gnu.format("program", ";", "", ";", 2): ["GPL-2.0-or-later"],
        gnu.format("library", ";", "Lesser ", ";", 2.1): ["LGPL-2.1-or-later"],
        gnu.format("program", ":", "Affero ", ",", 3): ["AGPL-3.0-or-later"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.": ["GPL-3.0-only"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": ["LGPL-3.0-only"],
        bsd.format(""): ["BSD-2-Clause"],
        bsd.format(third): ["BSD-3-Clause"],
        bsd[:120]: ["BSD"],
        "modify it under the terms of the GNU General Public License version 2 as\n * published by the Free Software Foundation.": ["GPL-2.0-only"],
        "under the terms of the GNU General Public License version 3 as published by the Free Software Foundation": ["GPL-3.0-only"],
        gnu.format("program", ":", "", ",", 3).split(", or (")[0] + ".": ["GPL-3.0-only"],
        gnu.format("program", ":", "", ",", 2).split(", or (")[0] + ".": ["GPL-2.0-only"],
        # No version that is known.
        gnu.format("program", ":", "", ",", 7): [],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": ["ISC"],
    }
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == list(want.values())


def test_section_tokens_add_up(docs, rows, empty):
    got = token_counts.section_tokens(docs).collect()
    assert len(got) == len(rows) and all(sum(r.sections) == r.n_tokens for r in got)
    assert all(r.n_tokens == 0 and r.sections == [] for r in got if not dict((x[0], x[1]) for x in rows)[r.doc_id])
    assert token_counts.section_tokens(empty).count() == 0


def test_long_runs_of_blanks(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    with open(path, "rb") as file:
        encoder, _ = token_counts._encoder(file.read())
    monkeypatch.setattr(token_counts, "_BLANKS", re.compile(r"[\t-\r \x85\u3000]{3,}"))
    rng = random.Random(7)
    for text in ["   ", "a   ", "   b", "a   \nb", "\n\n\n1", *("".join(rng.choices("ab1. \n\t\u3000", (3, 1, 1, 1, 9, 3, 2, 1), k=60)) for _ in range(200))]:
        assert token_counts.encode(encoder, text).tolist() == encoder.encode_ordinary(text)
    monkeypatch.undo()
    docs = spark.createDataFrame([(1, "one" + " " * 1_000_000 + "two"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.section_tokens(docs).collect()}
    assert got[1].n_tokens > 100_000 and len(got[2].sections) == 1_000_000


def test_archives_round_trip(spark, scratch):
    html = ["<p>é\r\n\r\nWARC/1.0</p>", "same", None, "same", "", "same", "x" * 300_000]
    pages = [(2**60 + i, [None, "http://b.example/x y", "https://a.b.example/?q=1"][i % 3], h, None if i == 1 else "2024-01-01 00:00:00") for i, h in enumerate(html)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, captured_at string")
    web_archive.write_archives(table.repartition(3), f"{scratch}/warc")
    got = web_archive.merge_index(web_archive.read_captures(spark, f"{scratch}/warc")).collect()
    first = {}
    for page, _, h, _ in pages:
        first.setdefault(h or "", page)
    want = {p: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), None if first[h or ""] == p else first[h or ""]) for p, _, h, _ in pages}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == want
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert keys == sorted(keys)


def test_merging_runs():
    rng = random.Random(5)
    for k in range(8):
        runs = [sorted((rng.randrange(9), i, j) for j in range(rng.randrange(6))) for i in range(k)]
        assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)
