"""From raw documents to a training mix, one written table per stage.

Each stage takes what the stage before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.llm import language_id, quality_classifier
from weekpanel.llm.decontamination import contamination
from weekpanel.llm.mixing import mixed_texts
from weekpanel.llm.near_duplicates import near_duplicates
from weekpanel.llm.text import keep_texts
from weekpanel.sources.warehouse import new_run_folder

# Below this probability a text is of no language that the model knows.
MIN_LANGUAGE_SCORE = 0.4


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score lies below the classifier's threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_classifier.train(docs, labels, F.lit(True))
    return keep_texts(docs, lambda texts: model.score(quality_classifier.features(texts)) >= quality_classifier.KEEP_SCORE)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that resemble no language of the corpus.

    If no document has a language, there is nothing to resemble and all with letters stay.
    """
    model = language_id.train(docs)

    def good(texts) -> np.ndarray:
        if not model.languages:
            return language_id.buckets(texts)[2] > 0
        p, letters = model.probabilities(texts)
        return (letters > 0) & (p.max(axis=1) >= MIN_LANGUAGE_SCORE)

    return keep_texts(docs, good)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    # Rows that repeat a document's id and text are copies too.
    left = docs.join(copies, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("not contaminated").select("document.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix at target weights: pieces of text by output shard and slot."""
    return mixed_texts(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each stage's output is written and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
