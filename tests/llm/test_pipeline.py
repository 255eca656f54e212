"""The corpus pipeline: each stage on made-up texts with odd rows, then all stages in a row."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the thing with would house river morning other through bright".split(),
    "fr": "été que oiseau leçon maison toujours rivière matin autre vers".split(),
    "de": "über nicht schön haus fluß morgen andere durch immer licht".split(),
}
ODD = [None, "", " \n\t ", "12 + 3"]


def prose(rng, lang, n=80):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n))


def table(spark, texts):
    """Documents of (doc_id, text), with their language and one of two sources."""
    return spark.createDataFrame([(i, text, ["en", "fr", "de"][i % 3], "ab"[i % 2], len(text or "")) for i, text in texts], COLUMNS)


@pytest.fixture(scope="module")
def good():
    rng = random.Random(8)
    return {i: prose(rng, ["en", "fr", "de"][i % 3]) for i in range(240)}


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def labelled(spark, folder, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def items(spark, folder, texts):
    spark.createDataFrame(list(enumerate(texts)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def junk(text):
    return " ".join(f"{w.upper()}###" for w in text.split())


def test_quality_drops_junk(spark, good, scratch):
    texts = {i: junk(text) if i % 4 == 0 else text for i, text in good.items()}
    labelled(spark, scratch, [(i, int(i % 4 > 0), 0) for i in range(160)] + [(5000, None, None)])
    docs = table(spark, [*texts.items(), *enumerate(ODD, 900)])
    kept = pipeline.good_quality(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert [i for i in ids(kept) if i < 900] == [i for i in texts if i % 4]
    assert pipeline.good_quality(spark, docs.limit(0), scratch).count() == 0


def test_language_drops_texts_without_letters(spark, good, scratch):
    docs = table(spark, [*good.items(), *enumerate(ODD, 900)])
    kept = pipeline.known_language(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == sorted(good)
    # Without any language nothing can be unlike the others.
    unnamed = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    assert ids(pipeline.known_language(spark, unnamed, scratch)) == sorted(good)
    assert pipeline.known_language(spark, docs.limit(0), scratch).count() == 0


def test_one_of_each_group_stays(spark, good, scratch):
    near = good[7].split()
    near[40] = "changed"
    copies = [(300, good[3]), (301, good[3].upper()), (302, " ".join(near)), (7, good[7])]
    docs = table(spark, [*good.items(), *copies, *enumerate(ODD, 900)])
    kept = pipeline.one_of_each(spark, docs, scratch)
    # Texts without words have no copies; of repeated rows one stays.
    assert kept.columns == docs.columns and ids(kept) == [*sorted(good), 900, 901, 902, 903]
    assert pipeline.one_of_each(spark, docs.limit(0), scratch).count() == 0


def test_benchmark_passages_go(spark, good, scratch):
    items(spark, scratch, [" ".join(good[6].split()[10:30]), None, ""])
    docs = table(spark, [*good.items(), (300, "before " + good[6].upper()), *enumerate(ODD, 900)])
    kept = pipeline.no_benchmarks(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == sorted([*(set(good) - {6}), *range(900, 904)])
    assert pipeline.no_benchmarks(spark, docs.limit(0), scratch).count() == 0


def test_all_stages(spark, good, scratch):
    texts = {i: junk(text) if i % 4 == 0 else text for i, text in good.items()}
    texts |= {400: texts[1], 401: texts[2] + " end"}
    labelled(spark, scratch, [(i, int(i % 4 > 0), 0) for i in range(160)])
    items(spark, scratch, [texts[5]])
    table(spark, [*texts.items(), *enumerate(ODD, 900)]).write.parquet(f"{scratch}/documents.parquet")
    mix = pipeline.run(spark, scratch).collect()
    want = {i for i in good if i % 4} - {5}
    assert {r.doc_id for r in mix} <= want
    # What the mix takes are passages of the documents that stayed.
    assert mix and all(r.text.strip() in texts[r.doc_id] for r in mix)
