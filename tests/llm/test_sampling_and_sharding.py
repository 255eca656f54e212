"""Target sampling, the source audit and sharding against brute force on made-up texts with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from weekpanel.llm import draws, mixing, sharding, source_divergence, target_sampling

SCHEMA = "doc_id long, text string, lang string, source string, n long, shard string"
ODD = [None, "", " \n\t ", "\n\n", "one", "one\n", "É é\nÉ", "THE the\n\nTHE", "\U0001f600 \U0001f600", "a-b\r\nc\n-\nd"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    vocabulary = [f"{w}{c}" for w in "alpha beta gamma delta omega river stone cloud".split() for c in "abcdefgh"]
    shared = [" ".join(rng.choices(vocabulary, k=9)) for _ in range(6)]
    texts = []
    for _ in range(150):
        own = [rng.choice(shared) if rng.random() < 0.6 else " ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(rng.randrange(1, 8))]
        texts.append("\n".join(own))
    texts += [texts[0]] * 40 + ODD + [" ".join(rng.choices(vocabulary, k=30_000)), "\n".join(["same line"] * 5000)]
    out = [(i, text, ["en", "fr", None, ""][i % 4], ["a", "b", "é", None, ""][i % 5], i, "clash") for i, text in enumerate(texts)]
    return out + out[:3]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(pair) for pair in zip(words, words[1:])]]


def drawn(rows, target):
    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([r[1] for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = []
    for i, text, *_ in rows:
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long = sorted((r for r in out if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    return out, [r[0] for r in long[: len(long) * 25 // 100]]


@pytest.mark.parametrize("frequent", [target_sampling.FREQUENT_LINES, 1])
def test_draw_like_target(spark, docs, rows, empty, monkeypatch, frequent):
    monkeypatch.setattr(target_sampling, "FREQUENT_LINES", frequent)
    items = ["river clouda\nstonea", None, "", rows[3][1], rows[3][1]]
    got = target_sampling.draw_like(docs, spark.createDataFrame([(x, 1) for x in items], "text string, doc_id int")).collect()
    want, order = drawn(rows, items)
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in got) == sorted(want)
    assert [r.doc_id for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == order
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(order) + 1))


def test_draw_from_nothing(spark, docs, empty):
    assert target_sampling.draw_like(empty, docs).count() == 0
    assert target_sampling.draw_like(docs, empty).count() == docs.count()
    nameless = spark.createDataFrame([(None, "a b\nc"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_features for r in target_sampling.draw_like(nameless, docs).collect()) == [0, 5]


def audited(rows, min_docs):
    docs_with, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold(text))
        groups[lang].add(source)
        docs_with[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs_with[lang].items() if n >= min_docs]
        whole = Counter({t: sum(counts[lang, s][t] for s in sources) for t in kept})

        def share(own):
            n = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (n + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: share(counts[lang, s]) for s in sources}, share(whole)
        for s in sources:
            pairs = sorted((-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s)
            terms = sorted((-f(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            for part, found in (("pair", pairs), ("term", terms[:10])):
                out |= {(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("min_docs", [2, 10, 10_000])
def test_source_audit(docs, rows, min_docs):
    got = [tuple(r) for r in source_divergence.audit_sources(docs, min_docs).collect()]
    assert len(got) == len(set(got)) and set(got) == audited(rows, min_docs)


def test_source_audit_with_many_entries(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(source_divergence, "PAIRS_AT_ONCE", 1)
    assert {tuple(r) for r in source_divergence.audit_sources(docs, 3).collect()} == audited(rows, 3)
    assert source_divergence.audit_sources(empty).count() == 0


@pytest.mark.parametrize("shards", [1, 8, 300])
def test_shards_are_exact(docs, rows, shards):
    got = sharding.shuffle_into_shards(docs, shards).collect()
    assert sorted(map(str, (tuple(r.document) for r in got))) == sorted(map(str, rows))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_shuffle_is_uniform(spark, empty):
    places = np.zeros((6, 6))
    few = spark.createDataFrame([(i,) for i in range(6)], "doc_id long").repartition(3).cache()
    for seed in range(60):
        for r in sharding.shuffle_into_shards(few, 2, seed).collect():
            places[r.document.doc_id, 3 * r.shard + r.slot] += 1
    # 25 degrees of freedom: the sum exceeds 60 in one of 10,000 uniform shuffles.
    assert ((places - 10) ** 2 / 10).sum() < 60
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    got = np.array([draws.hypergeometric(rng, 30, 70, 20) for _ in range(4000)])
    assert got.mean() == pytest.approx(6, abs=0.15) and got.var() == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.12)
    assert [draws.hypergeometric(rng, *x) for x in [(0, 5, 3), (5, 0, 3), (5, 5, 0), (5, 5, 10)]] == [0, 3, 0, 5]
    many = draws.hypergeometric(rng, 10**11, 3 * 10**11, 2 * 10**11)
    assert abs(many - 5 * 10**10) < 6 * 140_000


@pytest.mark.parametrize("scale", [1, 10**9])
def test_shards_of_a_mix_use_up_the_quotas(scale):
    quotas = np.array([5, 0, 40, 300, 7]) * scale
    slots = 50 * scale
    dealt = [mixing.draw(k, 8, slots, quotas, 3, {}) for k in range(8)]
    assert (sum(counts for counts, _ in dealt) == quotas).all()
    assert [int(counts.sum()) for counts, _ in dealt] == [slots] * 7 + [2 * scale]
    assert all((before == sum([c for c, _ in dealt[:k]], np.zeros(5, int))).all() for k, (_, before) in enumerate(dealt))
