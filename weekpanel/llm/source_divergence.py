"""How far the sources of each language differ in their words, and by which words.

A source's smoothed share of a term is compared with that of every other source of the language.
What two sources add to their distance depends on the two counts alone, so terms are handled 64 at
a time: for each source and count there is one 64-bit set of the terms that occur so often. The
intersection of two such sets has as many bits as there are terms with that pair of counts, and
terms that a source lacks are the complement of all its sets. Terms are numbered by frequency, so
neighbours share few distinct counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpanel.llm.text import lower_ascii
from weekpanel.sources.warehouse import new_run_folder

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000  # shares are whole billionths
PAIRS_AT_ONCE = 1 << 20
# Terms are runs of letters and everything beyond ASCII.
SEPARATOR = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in billionths and at least 1. Decimals keep it exact."""
    return (1 + F.call_function("div", F.lit(SCALE).cast("decimal(20,0)") * (count + 2).cast("decimal(18,0)"), (total + 2 * terms).cast("decimal(38,0)"))).cast("long")


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def count_terms(texts: DataFrame) -> DataFrame:
    """Per language, source and term: occurrences ``n`` and documents ``docs``."""
    words = F.array_remove(F.split(lower_ascii(F.col("text")), SEPARATOR), "")
    lists = texts.select("lang", "source", words.alias("words")).select("lang", "source", F.posexplode(F.array("words", F.array_distinct("words"))).alias("once", "terms"))
    each = lists.select("lang", "source", "once", F.explode("terms").alias("term"))
    return each.groupBy("lang", "source", "term").agg(F.count_if(F.col("once") == 0).alias("n"), F.count_if(F.col("once") == 1).alias("docs"))


def number_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """The terms that enough documents of a language hold, each with its place: a ``block`` of 64
    terms of similar frequency and a ``bit`` in it."""
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    order = [F.col("total").desc(), F.col("term")]
    parted = kept.repartitionByRange("lang", *order).withColumn("part", F.spark_partition_id().cast("long"))
    place = (F.row_number().over(Window.partitionBy("part", "lang").orderBy(*order)) - 1).cast("long")
    return parted.withColumn("place", place).select("lang", "term", "total", F.expr("shiftleft(part, 40) + place div 64").alias("block"), F.expr("cast(place % 64 as int)").alias("bit"))


def block_distances(codes: np.ndarray, shares: np.ndarray, sets: np.ndarray, every: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Distances that one block adds between all its sources: (source codes, matrix).

    Every source has one entry without a set, its share of absent terms.
    """
    order = np.argsort(codes, kind="stable")
    codes, shares, sets = codes[order], shares[order], sets[order].copy()
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    held = np.repeat(np.bitwise_or.reduceat(sets, starts), np.diff(starts, append=len(codes)))
    absent = sets == 0
    sets[absent] = every & ~held[absent]
    out = np.zeros((len(starts), len(starts)), np.int64)
    step = max(1, PAIRS_AT_ONCE // len(codes) // 64)  # a source has at most 65 entries
    for first in range(0, len(starts), step):
        own = starts[first : first + step]
        rows = slice(own[0], starts[first + step] if first + step < len(starts) else len(codes))
        p, q = shares[rows, None], shares[None, :]
        cells = np.bitwise_count(sets[rows, None] & sets[None, :]).astype(np.int64)
        added = cells * ((p - q) ** 2 // (p + q))
        out[first : first + step] = np.add.reduceat(np.add.reduceat(added, own - own[0], axis=0), starts, axis=1)
    return codes[starts], out


def _pair_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the blocks of a language before it sends them: one number for each pair of sources."""
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        ends, entries = batch["entries"].offsets.to_numpy(), batch["entries"].values
        codes, shares = entries.field("code").to_numpy(), entries.field("share").to_numpy()
        sets, every = entries.field("terms").to_numpy().view(np.uint64), batch["every"].to_numpy().view(np.uint64)
        for i, lang in enumerate(batch["lang"].to_pylist()):
            span = slice(ends[i], ends[i + 1])
            own, added = block_distances(codes[span], shares[span], sets[span], every[i])
            # Every block of a language has all its sources.
            sums[lang] = (own, sums[lang][1] + added if lang in sums else added)
    for lang, (own, total) in sums.items():
        for code, row in zip(own, total, strict=True):
            n = len(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array(np.full(n, code)), pa.array(own), pa.array(row)], ["lang", "code", "other", "value"])


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Rows of part ``pair``: ``value`` is the distance from ``source`` to the source ``item``, over all
    terms that at least ``min_docs`` documents of the language hold. Rows of part ``term``: ``item``
    is a term that the source uses more than its language does, for the ``top_terms`` with the
    greatest distance. ``rank`` counts from 1 by falling value, then by item. NULL in ``lang``,
    ``source`` or ``text`` counts as an empty text. Without such terms all distances are 0. A task
    holds one number for each pair of sources of a language, as the result does.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "source-divergence")
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(count_terms(texts), "counts")
    kept = stored(number_terms(counts, min_docs), "terms")
    cells = stored(counts.drop("docs").join(kept, ["lang", "term"]), "cells")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    code = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    groups = texts.select("lang", "source").distinct().withColumn("code", code)
    groups = groups.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["source_total", "terms", "lang_total"]), "groups")

    # One set for each source and count in a block; the entry with an empty set stands for absent terms.
    own_share = share(F.col("n"), F.col("source_total"), F.col("terms"))
    sets = cells.groupBy("lang", "block", "source", "n").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("set"))
    entries = sets.join(groups, ["lang", "source"]).select("lang", "block", F.struct("code", own_share.alias("share"), F.col("set").alias("terms")).alias("entry"), F.lit(0).cast("long").alias("every"))
    blocks = kept.groupBy("lang", "block").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("every"))
    lacking = share(F.lit(0), F.col("source_total"), F.col("terms"))
    absent = blocks.join(groups, "lang").select("lang", "block", F.struct("code", lacking.alias("share"), F.lit(0).cast("long").alias("terms")).alias("entry"), "every")
    whole = entries.union(absent).groupBy("lang", "block").agg(F.collect_list("entry").alias("entries"), F.bit_or("every").alias("every"))
    distances = whole.mapInArrow(_pair_distances, "lang string, code int, other int, value long").groupBy("lang", "code", "other").agg(F.sum("value").alias("value"))

    own = groups.select("lang", "source", "code")
    others = groups.select("lang", F.col("source").alias("item"), F.col("code").alias("other"))
    pairs = own.join(others, "lang").where("code <> other").join(distances, ["lang", "code", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    lang_share = share(F.col("total"), F.col("lang_total"), F.col("terms"))
    marked = cells.join(groups, ["lang", "source"]).select("lang", "source", "term", own_share.alias("p"), lang_share.alias("q")).where("p > q")
    marked = marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", place).union(marked.withColumn("rank", place).where(F.col("rank") <= top_terms))


def documents_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the whole ``documents`` table."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
