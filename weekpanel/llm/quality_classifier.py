"""Document quality by histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.llm.statistics import statistics
from weekpanel.llm.text import Texts, remainder, slices

KEEP_SCORE = 0.3
TRAINING_ROWS = 20_000  # labelled documents that the trees learn from, at most
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, LEAF_PENALTY, LEAF_ROWS = 0.15, 1.0, 10
HELD_OUT_FOLD = 0


def features(texts: Texts) -> np.ndarray:
    """One row of ratios per text; an empty text is all zeros."""
    s = {k: v.astype(np.float64) for k, v in statistics(texts).items()}
    n, chars, lines = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1), np.maximum(s["n_lines"], 1)
    by_chars = [s[k] / chars for k in ("upper", "lower", "digits", "stops", "bangs", "symbols")]
    return np.stack(
        [np.log1p(s["n_words"]), s["word_chars"] / n, s["n_distinct"] / n, s["n_repeat_words"] / n, s["n_dup_lines"] / lines, s["n_words"] / lines, *by_chars],
        axis=1,
    )


@dataclass
class Trees:
    """Complete binary trees, flattened: node k's children are 2k + 1 and 2k + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosts trees on the logistic loss; splits are sought over histograms of binned values.

    Without rows every score is 0.5.
    """
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    share = (y.sum() + 1) / (len(y) + 2)
    model = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)), float(np.log(share / (1 - share))))
    if not len(y):
        return model
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    width = x.shape[1]
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(width)], axis=1)
    place = binned + np.arange(width) * BINS
    total = np.full(len(y), model.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, n = 2**depth - 1, 2**depth
            cell = ((node - first)[:, None] * width * BINS + place).ravel()
            g, h, c = (
                np.bincount(cell, np.repeat(v, width), n * width * BINS).reshape(n, width, BINS).cumsum(axis=2)
                for v in (slope, bend, np.ones(len(y)))
            )
            gain = sum(a**2 / (b + LEAF_PENALTY) for a, b in ((g, h), (g[..., -1:] - g, h[..., -1:] - h)))
            gain = np.where((c >= LEAF_ROWS) & (c[..., -1:] - c >= LEAF_ROWS), gain - g[..., -1:] ** 2 / (h[..., -1:] + LEAF_PENALTY), 0)[..., :-1]
            best = gain.reshape(n, -1).argmax(axis=1)
            f, b = np.divmod(best, BINS - 1)
            useful = gain.reshape(n, -1)[np.arange(n), best] > 1e-9
            model.feature[t, first : first + n] = f
            model.threshold[t, first : first + n] = np.where(useful, edges[b, f], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.threshold[t, node])
        g, h = (np.bincount(node - inner, v, leaves) for v in (slope, bend))
        model.leaf[t] = -LEARNING_RATE * g / (h + LEAF_PENALTY)
        total += model.leaf[t][node - inner]
    return model


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, rows: int = TRAINING_ROWS) -> Trees:
    """Fits the trees on at most ``rows`` labelled documents, drawn by the hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; other values are
    ignored). ``learn_from`` restricts both. Statistics come from the executors; the driver
    sees one short vector per sampled document.
    """
    sample = labels.where("quality in (0, 1) and doc_id is not null").where(learn_from)
    sample = sample.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                own = batch.slice(texts.first, texts.rows)
                yield pa.RecordBatch.from_arrays([own["doc_id"], own["quality"], pa.array(list(features(texts)), pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    # At most `rows` pairs of an id and a label are broadcast.
    joined = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col("quality").cast("int"))), "doc_id")
    got = joined.select("doc_id", "quality", "text").mapInArrow(vectors, "doc_id long, quality int, x array<double>").toPandas()
    got = got.sort_values("doc_id", kind="stable")
    x = np.stack(got["x"].to_list()) if len(got) else np.zeros((0, 1))
    return fit(x, got["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """Per row of ``docs``: doc_id, ``score`` (0 to 1, higher is better) and ``predicted``.

    Whole texts are scored; NULL and empty texts get the score of a text without words. Only
    the text enters the score.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                score = model.score(features(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.rows), pa.array(score), pa.array((score >= KEEP_SCORE).astype(np.int32))], ["doc_id", "score", "predicted"]
                )

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from ``labels`` outside the held-out fifth of ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = remainder("doc_id", 5) == HELD_OUT_FOLD
    scored = score_quality(docs, train(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
