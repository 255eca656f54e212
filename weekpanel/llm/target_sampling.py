"""Documents drawn so that their words resemble those of a target corpus.

Features are single words and pairs of neighbouring words, hashed into buckets. A bucket gains what
the target holds more of it than the documents do; a document weighs the mean gain of its features,
and random noise on the weights turns the highest scores into a draw without replacement.

Most text repeats line by line. So texts are cut at their line feeds, the features of each distinct
line are computed once and multiplied by its occurrences, and the pairs of words that a line feed
parts are added on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpanel.llm.text import lower_ascii
from weekpanel.sources.warehouse import new_run_folder

BUCKETS = 10_000
SHARE = 25  # per cent of the documents that are long enough
MIN_WORDS = 20
# A line with this share of all lines is joined by broadcast; there can't be more such lines than this.
FREQUENT_LINES = 100_000
# Words are runs of digits, letters and everything beyond ASCII; all else but the line feed parts them.
GAPS = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"


def lines(text: Column) -> Column:
    """The lines that have words, each as its lower-cased words joined by one space."""
    plain = F.regexp_replace(F.coalesce(lower_ascii(text), F.lit("")), GAPS, " ")
    return F.array_remove(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), "")


def bucket(feature: Column) -> Column:
    return (F.crc32(feature) % BUCKETS).cast("int")


def line_buckets(line: Column) -> Column:
    """The buckets of all words and pairs of neighbouring words in a line."""
    words = F.split(line, " ")
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.transform(F.concat(words, pairs), bucket)


def seam_buckets(found: Column) -> Column:
    """The buckets of the pairs that a line's last word forms with the next line's first."""
    before, after = F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, 2, F.size(found))
    return F.transform(F.zip_with(before, after, lambda a, b: F.concat_ws(" ", F.substring_index(a, " ", -1), F.substring_index(b, " ", 1))), bucket)


def write_features(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Two tables: each distinct line with ``key``, occurrences ``n`` and ``buckets``; each document
    with ``row``, the ``keys`` of its lines and the buckets at their ``seams``."""
    spark = docs.sparkSession
    key = F.unhex(F.md5("line"))
    texts = docs.select("doc_id", lines(F.col("text")).alias("lines"))
    counted = texts.select(F.explode("lines").alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    counted.select(key.alias("key"), "n", line_buckets(F.col("line")).alias("buckets")).write.parquet(f"{folder}/lines")
    keys = F.transform("lines", lambda line: F.unhex(F.md5(line)))
    texts.select("doc_id", F.monotonically_increasing_id().alias("row"), keys.alias("keys"), seam_buckets(F.col("lines")).alias("seams")).write.parquet(f"{folder}/texts")
    return spark.read.parquet(f"{folder}/lines"), spark.read.parquet(f"{folder}/texts")


def bucket_counts(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """How many features of all texts fall into each bucket that has any."""
    inside = distinct.select(F.explode("buckets").alias("bucket"), "n").groupBy("bucket").agg(F.sum("n").alias("n"))
    seams = texts.select(F.explode("seams").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))
    return inside.union(seams).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(own: DataFrame, target: DataFrame) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed shares in the target and in the documents."""
    s, t = ({row.bucket: row.n for row in counts.collect()} for counts in (own, target))  # BUCKETS rows at most
    all_s, all_t = sum(s.values()) + BUCKETS, sum(t.values()) + BUCKETS
    ratios = [(t.get(b, 0) + 1) * all_s / ((s.get(b, 0) + 1) * all_t) for b in range(BUCKETS)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def summed_gains(table: DataFrame, buckets: str, gains: np.ndarray) -> DataFrame:
    """The table with the list ``buckets`` replaced by its length, ``features``, and the sum of its gains."""
    kept = [f for f in table.schema if f.name != buckets]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch[buckets]
            ends = lists.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains[lists.values.to_numpy(zero_copy_only=False)])])
            own = [pa.array(np.diff(ends).astype(np.int64)), pa.array(sums[ends[1:]] - sums[ends[:-1]])]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *own], [*(f.name for f in kept), "features", "gain"])

    return table.mapInArrow(add_up, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "features long", "gain long"]))


def weigh(distinct: DataFrame, texts: DataFrame, gains: np.ndarray, folder: str) -> DataFrame:
    """Per document: doc_id, row, n_features and weight, the floored mean of its features' gains."""
    spark = texts.sparkSession
    summed_gains(distinct, "buckets", gains).write.parquet(f"{folder}/line-gains")
    known = spark.read.parquet(f"{folder}/line-gains")
    occurrences = known.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_frequent = F.col("n") * FREQUENT_LINES >= occurrences
    frequent = F.broadcast(known.where(is_frequent).drop("n"))
    placed = texts.select("row", F.explode("keys").alias("key"))
    parts = [
        summed_gains(texts.select("doc_id", "row", "seams"), "seams", gains),
        placed.join(frequent, "key").select(F.lit(None).alias("doc_id"), "row", "features", "gain"),
        placed.join(frequent, "key", "left_anti").join(known.where(~is_frequent), "key").select(F.lit(None).alias("doc_id"), "row", "features", "gain"),
    ]
    sums = parts[0].union(parts[1]).union(parts[2]).groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("features").alias("n_features"), F.sum("gain").alias("gain"))
    mean = F.when(F.col("n_features") > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(0)
    return sums.select("doc_id", "row", "n_features", mean.cast("long").alias("weight"))


def draw_like(docs: DataFrame, target: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS, seed: int = 7) -> DataFrame:
    """Draws ``share`` per cent of the documents with ``min_words`` words, those like ``target`` first.

    One row per row of ``docs`` (doc_id, text): ``n_features``, ``weight``, ``score`` (the weight with
    noise that depends on the seed and the id alone) and ``rank`` among the drawn, from 1 by falling
    score and rising id, else NULL. NULL and blank texts have no features and weight 0. Repeated rows
    count and are drawn each on their own; rows without an id share one noise value. An empty target
    favours what is rare in the documents.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "target-sampling")
    distinct, texts = write_features(docs, f"{folder}/documents")
    wanted = write_features(target.select(F.lit(0).alias("doc_id"), "text"), f"{folder}/target")
    gains = bucket_gains(bucket_counts(distinct, texts), bucket_counts(*wanted))

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    scored = weigh(distinct, texts, gains, folder).withColumn("score", F.col("weight") + noise)
    # A text of w words has w single words and w - 1 pairs.
    scored = scored.withColumn("short", F.col("n_features") < 2 * min_words - 1)

    # Ranks over range partitions: each knows how many rows come before it, so no task sorts them all.
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id"), F.col("row")]
    scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    sizes = scored.groupBy("part").agg(F.count_if(~F.col("short")).alias("n")).orderBy("part").toPandas()
    drawn = int(sizes["n"].sum()) * share // 100
    starts = spark.createDataFrame(list(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist(), strict=True)), "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    ranked = scored.join(F.broadcast(starts), "part").withColumn("place", place)  # one row per partition
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(~F.col("short") & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def documents_drawn(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the ``benchmark`` texts."""
    return draw_like(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
