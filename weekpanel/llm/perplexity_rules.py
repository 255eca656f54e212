"""Quality rules on whole texts: length, repetition and the perplexity of a character model.

The language model is an interpolated Kneser-Ney model with three discounts over four-grams of
characters, each code point being a character of its own. So real words can be told from random
letters in every alphabet. The model is fitted on the texts that it judges and grows with them, so it
is a Spark table with the log probability of each four-gram that occurs. Its most frequent rows are
broadcast, all others are joined; how many are broadcast changes no result. A document is rejected
if its perplexity lies outside the band of its language: three interquartile ranges of the log
perplexity below the lower or above the upper quartile of that language's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.llm.statistics import statistics
from weekpanel.llm.suffix_tree import joined, most_frequent, position, table
from weekpanel.llm.text import Texts, slices
from weekpanel.sources.warehouse import new_run_folder

ORDER = 4
BITS = 21  # of a code point; three of them fill 63 bits
CODE_POINTS = 0x110000
PENDING = 1_000_000
BROADCAST_ROWS = 1 << 21  # 12 bytes each
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
BAND_WIDTH = 3.0  # interquartile ranges beyond the quartiles


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The code point of each character of the texts, and the rows' offsets in them."""
    starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
    out = texts.data[starts].astype(np.uint64)
    wide = np.flatnonzero(out > 127)
    length = 2 + (out[wide] >= 0xE0) + (out[wide] >= 0xF0)
    point = out[wide] & (np.uint64(0x7F) >> length.astype(np.uint64))
    for k in range(1, 4):
        more = np.flatnonzero(length > k)
        point[more] = point[more] << np.uint64(6) | (texts.data[starts[wide[more]] + k] & 0x3F)
    out[wide] = point
    return out, np.searchsorted(starts, texts.offsets)


def grams(texts: Texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The four-gram that ends at each character of the texts, whether it lies in one text, and the
    rows' offsets in them. A four-gram is its hash, its first character and the other three."""
    first, offsets = characters(texts)
    rest = np.zeros(len(first), np.uint64)
    for k in range(ORDER - 1):
        rest[k:] |= first[: len(first) - k] << np.uint64(BITS * k)
    first = np.roll(first, ORDER - 1)
    whole = np.ones(len(first), bool)
    for k in range(ORDER - 1):
        at = offsets[:-1] + k
        whole[at[at < offsets[1:]]] = False
    return [joined(rest, first), first, rest], whole, offsets


def runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run of them starts in it.

    Places are sorted along in the keys' low bits, which is faster than sorting places by keys. Keys
    that differ in these bits alone may form several runs each.
    """
    low = np.uint64((1 << len(key).bit_length()) - 1)
    packed = key & ~low | np.arange(len(key), dtype=np.uint64)
    packed.sort()
    order = (packed & low).view(np.int64)
    return order, np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each four-gram (``key``, ``first``, ``rest``) occurs over all texts (``n``); tasks add
    up before they send."""
    names = ["key", "first", "rest", "n"]

    def merged(pending: list[list[np.ndarray]]) -> list[np.ndarray]:
        *found, n = (np.concatenate(x) for x in zip(*pending, strict=True))
        order, starts = runs(found[0])
        return [*(x[order[starts]] for x in found), np.add.reduceat(n[order], starts)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            for texts in slices(batch.column("text")):
                found, whole, _ = grams(texts)
                if whole.any():
                    pending.append([*(x[whole] for x in found), np.ones(int(whole.sum()), np.int64)])
                    size += len(pending[-1][0])
                if size > 2 * PENDING:
                    pending = [merged(pending)]
                    size = len(pending[0][0])
                    if size > PENDING:
                        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pending.pop()], names)
                        size = 0
        if pending:
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in merged(pending)], names)

    sent = docs.select("text").mapInArrow(count, ", ".join(f"{x} long" for x in names))
    return sent.groupBy("key", "first", "rest").agg(F.sum("n").alias("n"))


def smoothed(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Adds ``p``, the probability of each n-gram's last character after its ``context``.

    ``n`` is the n-gram's count and ``shorter`` has the probabilities (``shorter_p``) of the n-grams
    without their first character (``lower``). Counts of one, two and more are discounted by amounts
    estimated from the counts of counts.
    """
    n = F.col("n")
    n1, n2, n3, n4 = (max(1, x) for x in counted.agg(*(F.count_if(n == k) for k in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    one, two, more = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.8, 2.7]).tolist()
    off = F.when(n == 1, one).when(n == 2, two).otherwise(more)
    contexts = counted.groupBy("context").agg(F.sum("n").alias("total"), F.sum(off).alias("passed"))
    return counted.join(contexts, "context").join(shorter, "lower").withColumn("p", (n - off + F.col("passed") * F.col("shorter_p")) / F.col("total"))


def fit(counted: DataFrame, folder: str) -> DataFrame:
    """Modified Kneser-Ney estimates: ``key``, ``n`` and ``log_p`` of each four-gram in ``counted``.

    Shorter n-grams count the distinct characters seen before them.
    """
    spark = counted.sparkSession
    tables = [counted.groupBy(F.col("rest").alias("gram")).agg(F.count("*").alias("n"))]
    for length in range(ORDER - 2, 0, -1):
        gram = F.col("gram").bitwiseAND(F.lit((1 << BITS * length) - 1))
        tables.insert(0, tables[0].groupBy(gram.alias("gram")).agg(F.count("*").alias("n")))
    shorter = spark.range(1).select(F.col("id").alias("lower"), F.lit(1 / CODE_POINTS).alias("shorter_p"))
    for length, found in enumerate(tables, 1):
        found = found.withColumns({"context": F.shiftright("gram", BITS), "lower": F.col("gram").bitwiseAND(F.lit((1 << BITS * (length - 1)) - 1))})
        smoothed(found, shorter).select(F.col("gram").alias("lower"), F.col("p").alias("shorter_p")).write.parquet(f"{folder}/order-{length}")
        shorter = spark.read.parquet(f"{folder}/order-{length}")
    context = F.shiftleft("first", BITS * (ORDER - 2)).bitwiseOR(F.shiftright("rest", BITS))
    found = counted.select("key", "n", context.alias("context"), F.col("rest").alias("lower"))
    return smoothed(found, shorter).select("key", "n", F.log("p").alias("log_p"))


def document_rules(docs: DataFrame) -> DataFrame:
    """The rules' figures and verdict for every row of ``docs`` (doc_id, text, lang).

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe
    the whole text; ``base_failed`` marks texts that are too short or repeat themselves too much,
    ``kept`` those that pass and whose ``log_perplexity`` lies in their language's band. NULL and
    empty texts have no words and fail. Documents without a language share a band. Texts of under
    four characters have no perplexity. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "perplexity")
    count_grams(docs).write.parquet(f"{folder}/counted")
    fit(spark.read.parquet(f"{folder}/counted"), folder).write.parquet(f"{folder}/model")
    model = spark.read.parquet(f"{folder}/model")
    frequent = most_frequent(model, BROADCAST_ROWS)
    shared = spark.sparkContext.broadcast(table(model.where(frequent).select("key", F.col("log_p").cast("float"))))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, log_p = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = statistics(texts)
                (key, *_), whole, offsets = grams(texts)
                order, starts = runs(key)
                at = np.empty(len(key), np.int64)
                at[order] = np.repeat(position(keys, key[order[starts]]), np.diff(starts, append=len(key)))
                at[~whole] = len(keys)
                rare = whole & (at == len(keys))
                n, sums, ends = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (whole, log_p[at].astype(float), rare))
                others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[rare].view(np.int64)))
                own = batch.slice(texts.first, texts.rows)
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["lang"], *(pa.array(found[k], pa.int64()) for k in names), pa.array(row + np.arange(texts.rows)), pa.array(np.diff(n)), pa.array(np.diff(sums)), others],
                    ["doc_id", "lang", *names, "row", "grams", "log_p", "rare"],
                )
                row += texts.rows

    shape = ", ".join(["doc_id long, lang string", *(f"{k} long" for k in names), "row long, grams long, log_p double, rare array<long>"])
    docs.select("doc_id", "text", "lang").mapInArrow(measure, shape).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    rare = measured.select("row", F.explode("rare").alias("key")).join(model.where(~frequent).select("key", F.col("log_p").alias("more")), "key")
    measured = measured.join(rare.groupBy("row").agg(F.sum("more").alias("more")), "row", "left")
    perplexity = F.when(F.col("grams") > 0, -(F.col("log_p") + F.coalesce("more", F.lit(0.0))) / F.col("grams"))
    measured = measured.select("doc_id", "lang", *names, perplexity.alias("log_perplexity"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    bands = measured.where("not base_failed").groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
    reach = BAND_WIDTH * (F.col("q")[1] - F.col("q")[0])
    bands = bands.select(F.col("lang").alias("band"), (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))
    inside = F.col("log_perplexity").between(F.col("low"), F.col("high"))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left").select(
        "doc_id", *names, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), "lang", "log_perplexity", "low", "high"
    )


def documents_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules applied to the whole ``documents`` table."""
    return document_rules(spark.read.parquet(f"{folder}/documents.parquet"))
