"""Benchmark passages in documents, by a prefix-filtered set join of DataFrame operations.

A benchmark item is the set of its windows of ten words. To hold a window, a document must hold
each of its words, so the join needs only the rarest one: words are ranked by their frequency in
all documents, the document's words are joined with the rarest word of each window, and the
position of that word fixes where the window would have to start. Starts outside the document are
dropped, and the rest are compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.sources.warehouse import new_run_folder

WINDOW_WORDS = 10
BROADCAST_ROWS = 500_000  # larger word tables are joined by a shuffle
# Words are runs of digits, letters a-z and everything beyond ASCII.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded_words(text: Column) -> Column:
    """The words of a text with A-Z as a-z; other letters keep their case."""
    # For pure ASCII, lower() changes A-Z alone and is much faster than translate().
    folded = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), SEPARATOR), "")


def _small_side(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``window`` (words) and the ``items`` that hold it; a shorter item is one window."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), folded_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda i: F.slice(F.col("words"), i, width))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """How much of every document lies in benchmark passages.

    One row per row of ``docs`` (doc_id, text): ``n_words``, ``n_hit`` (words inside any window of
    an item), ``n_items`` and ``items`` (text ids of the items with such windows, sorted) and
    ``contaminated``. NULL and empty texts have no words. Items without words match nothing; items
    without an id hit words but are not listed. ``document`` holds the whole row of ``docs``.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "decontamination")
    item_windows(benchmark, width).withColumn("id", F.xxhash64("window")).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    texts = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))

    # Rank the benchmark's words by their frequency in all documents.
    listed = _small_side(windows.select(F.explode("window").alias("word")).distinct())
    # explode_outer: with explode, Spark would first split each text once more to drop empty ones.
    seen = texts.select(F.explode_outer(folded_words(F.col("document.text"))).alias("word")).join(listed, "word").groupBy("word").agg(F.count("*").alias("n"))
    seen.write.parquet(f"{folder}/frequencies")
    frequency = spark.read.parquet(f"{folder}/frequencies")
    # A word that no document holds rules its windows out, so the inner join may drop it.
    placed = windows.select("id", F.size("window").alias("length"), F.posexplode("window").alias("place", "word")).join(frequency, "word")
    rarest = placed.groupBy("id", "length").agg(F.min(F.struct("n", "word", "place")).alias("rarest"), F.count("*").alias("found")).where("found = length")
    rarest = rarest.select("id", "length", "rarest.word", "rarest.place")
    rarest.write.parquet(f"{folder}/rarest")
    rarest = _small_side(spark.read.parquet(f"{folder}/rarest"))

    # The length is taken before the array is unfolded; after it, each word would carry the array.
    words = texts.select("row", folded_words(F.col("document.text")).alias("words")).withColumn("n", F.size("words"))
    at = words.select("row", "n", F.posexplode_outer("words").alias("at", "word"))
    starts = at.join(rarest, "word").withColumn("start", F.col("at") - F.col("place")).where("start >= 0 and start + length <= n")
    starts = starts.join(_small_side(windows), "id").groupBy("row").agg(F.collect_set(F.struct("start", "window", "items")).alias("candidates"))

    # The words pass through a generator (one row in, one row out). Spark cannot push a filter on
    # the results below it, where it would split the text anew for every candidate.
    once = F.explode_outer(F.array(folded_words(F.col("document.text"))))
    joined = texts.join(starts, "row", "left").select("document", "candidates", once.alias("words"))
    same = F.filter("candidates", lambda c: F.slice(F.col("words"), c["start"] + 1, F.size(c["window"])) == c["window"])
    held = joined.select("document", F.size("words").cast("long").alias("n_words"), F.when(F.col("candidates").isNotNull(), same).alias("held"))
    hit = F.array_distinct(F.flatten(F.transform("held", lambda c: F.sequence(c["start"], c["start"] + F.size(c["window"]) - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("held", lambda c: c["items"]))))
    found = held.select("document", "n_words", F.when(F.col("held").isNull(), 0).otherwise(F.size(hit)).cast("long").alias("n_hit"), F.coalesce(items, F.array().cast("array<string>")).alias("items"))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", (F.col("n_hit") > 0).alias("contaminated"), "document")


def documents_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document against every item of ``benchmark``; the item list is given as its SHA-256."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
