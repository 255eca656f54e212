"""Language of whole texts: sparse multinomial logistic regression on character n-grams.

Features are relative frequencies of hashed 1- to 3-grams of letters times their inverse document
frequency, which Spark counts over every training document. The weights are learned with
follow-the-regularised-leader and an elastic-net penalty on a bounded sample of documents per
language; a temperature fitted on sampled documents that the weights did not see calibrates the
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpanel.llm.text import Texts, mix, remainder, slices

UNKNOWN = "und"
ORDERS = 3
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
SAMPLE_PER_LANGUAGE = 800
CALIBRATION_SHARE = 5  # one sampled document in so many calibrates
PASSES = 3
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 0.02, 0.01
SCALE = 20.0  # brings relative frequencies to the size of the penalties
HELD_OUT_FOLD = 2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for other characters."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions x orders) buckets of the n-grams that end in a letter, the row offsets of the
    positions, and the number of letters per row. Runs of other characters count as one blank."""
    rows = [
        np.frombuffer(texts.data[a:b].tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
    ]
    # Two blanks before each row keep n-grams inside it.
    blanks = np.zeros(ORDERS - 1, np.uint32)
    letters = _letters()[np.concatenate([x for row in rows for x in (blanks, row)] or [blanks])]
    ends = np.cumsum([len(row) + ORDERS - 1 for row in rows])
    is_letter = letters > 0
    at = np.flatnonzero(is_letter)
    offsets = np.searchsorted(at, np.concatenate([[0], ends]))
    out = np.empty((len(at), ORDERS), np.int64)
    gram = np.zeros(len(at), np.uint64)
    for k in range(ORDERS):
        with np.errstate(over="ignore"):
            gram = gram * np.uint64(0x110001) + letters[at - k] + np.uint64(1)
            out[:, k] = mix(gram) >> np.uint64(64 - BUCKET_BITS)
    return out, offsets, np.diff(offsets)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, inverse document frequency included
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language per text, and the number of letters."""
        found, offsets, n = buckets(texts)
        logits = np.zeros((texts.rows, len(self.languages)))
        full = np.flatnonzero(n)
        if len(full):
            sums = self.weights[found[:, 0]]
            for k in range(1, ORDERS):
                sums += self.weights[found[:, k]]
            logits[full] = np.add.reduceat(sums, offsets[full], axis=0) * (SCALE / (ORDERS * n[full]))[:, None]
        return softmax((logits + self.bias) / self.temperature), n


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of documents that hold each bucket, and of all documents with letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for texts in slices(batch.column("text")):
                found, offsets, n = buckets(texts)
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    seen = np.zeros(BUCKETS, bool)
                    seen[found[a:b].ravel()] = True
                    total[:-1] += seen
                total[-1] += (n > 0).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    got = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS + 1, np.int64)
    out[got["bucket"]] = got["n"]
    return out[:-1], int(out[-1])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            found, offsets, n = buckets(texts)
            index, share = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                at, times = np.unique(found[a:b].ravel(), return_counts=True)
                index.append(at.astype(np.uint16).tobytes())
                share.append((times / max(1, (b - a) * ORDERS)).astype(np.float32).tobytes())
            own = batch.slice(texts.first, texts.rows)
            yield pa.RecordBatch.from_arrays([own["doc_id"], own["lang"], pa.array(index, pa.binary()), pa.array(share, pa.binary())], ["doc_id", "lang", "at", "share"])


def sample(docs: DataFrame, per_language: int) -> DataFrame:
    """The ``per_language`` documents of each language with the lowest hashes of their ids, as
    sparse vectors; rows without an id or language are left out.

    A first bound by the language's size keeps all but a few more from being moved. It only assumes
    that ids are distinct; a language whose ids repeat may have fewer, but at least one.
    """
    place = F.xxhash64("doc_id")
    named = docs.where("lang is not null and doc_id is not null")
    # Hashes are even, so the lowest `per_language` lie below this bound, by ten standard deviations.
    enough = per_language + 10 * per_language**0.5 + 10
    bounds = {lang: max(float(low), enough / n * 2.0**64 - 2.0**63) for lang, n, low in named.groupBy("lang").agg(F.count("*"), F.min(place)).collect()}
    bound = F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair))[F.col("lang")] if bounds else F.lit(None)
    drawn = named.where(place <= bound).select("doc_id", "lang", "text").mapInArrow(_vectors, "doc_id long, lang string, at binary, share binary")
    order = Window.partitionBy("lang").orderBy(place, "doc_id", "at", "share")
    return drawn.withColumn("k", F.row_number().over(order)).where(F.col("k") <= per_language).drop("k")


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learns from ``docs`` (doc_id, text, lang); rows without a language only enter the document
    frequencies.

    At most ``per_language`` documents of a language, drawn by the hash of their id, reach the
    driver, as sparse vectors. Without any language the model has none.
    """
    df, n = document_frequencies(docs)
    idf = np.log((n + 1) / (df + 1)) + 1
    rows = sample(docs, per_language).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    languages = sorted(set(rows["lang"]))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    y = rows["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy()
    at = [np.frombuffer(x, np.uint16).astype(np.int64) for x in rows["at"]]
    x = [np.frombuffer(s, np.float32) * idf[i] * SCALE for i, s in zip(at, rows["share"], strict=True)]
    order = np.random.default_rng(6).permutation(len(y))
    held, learned = order[::CALIBRATION_SHARE], np.delete(order, np.s_[::CALIBRATION_SHARE])
    if not len(learned):
        learned = held
    width = len(languages)
    # The last row of the state is the bias.
    z, squares = np.zeros((BUCKETS + 1, width)), np.zeros((BUCKETS + 1, width))

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, -(z - np.sign(z) * L1) / ((SMOOTH + np.sqrt(squares)) / RATE + L2), 0.0)

    for _ in range(PASSES):
        for i in learned:
            index, value = np.append(at[i], BUCKETS), np.append(x[i], 1.0)
            w = weights(z[index], squares[index])
            slope = softmax(value @ w)
            slope[y[i]] -= 1
            g = value[:, None] * slope
            more = squares[index] + g**2
            z[index] += g - (np.sqrt(more) - np.sqrt(squares[index])) / RATE * w
            squares[index] = more
    w = weights(z, squares)
    logits = np.stack([v @ w[i] + w[-1] for i, v in ((at[k], x[k]) for k in held)])
    temperatures = np.geomspace(0.05, 20, 60)
    # One doubtful label is assumed, so that a clean sample does not make every score exactly 1.
    doubt = 1 / (len(held) + 2)
    target = np.where(np.arange(width) == y[held][:, None], 1 - doubt, doubt / max(1, width - 1))
    losses = [-(target * np.log(softmax(logits / t) + 1e-12)).sum(axis=1).mean() for t in temperatures]
    return Model(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1], float(temperatures[int(np.argmin(losses))]))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``lang_pred`` and its probability ``score``.

    Texts that are NULL or have no letter are ``und`` with score 0, as is everything if the model
    knows no language. Only the text enters the prediction.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for texts in slices(batch.column("text")):
                if model.languages:
                    p, n = model.probabilities(texts)
                    best, score = np.where(n > 0, p.argmax(axis=1), len(names) - 1), np.where(n > 0, p.max(axis=1), 0.0)
                else:
                    best, score = np.zeros(texts.rows, int), np.zeros(texts.rows)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(texts.first, texts.rows), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    return remainder(doc_id, 4) == HELD_OUT_FOLD


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out quarter of ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
