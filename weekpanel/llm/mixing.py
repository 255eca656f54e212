"""A training mix of document sources at target weights.

Each source's documents, laid end to end, are cut into blocks of ``BLOCK_WORDS`` words. The mix is a
row of slots, dealt over output shards. Each shard draws how many of its slots go to each source:
multinomial draws, made conditional on the sources' totals so that every source meets its target
exactly. The k-th slot of a source takes the block that a pseudorandom permutation of the source's
blocks puts at k, with a new permutation for each pass over the source, and a join by block index
brings the documents in. Every draw depends on the seed and its place alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpanel.llm.draws import deal, permuted
from weekpanel.llm.text import slices, words
from weekpanel.sources.warehouse import new_run_folder

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
MAX_SOURCES = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: np.ndarray, weights: np.ndarray, passes: int = MAX_PASSES) -> np.ndarray:
    """Shares all words by weight; no source gets more than ``passes`` times its size, and what it
    cannot take goes to the others by weight."""
    full = sizes == 0
    out = np.zeros(len(sizes))
    while not full.all():
        rest = sizes.sum() - passes * sizes[full].sum()
        out = np.where(full, passes * sizes, rest * weights / weights[~full].sum())
        over = ~full & (out > passes * sizes)
        if not over.any():
            break
        full |= over
    return out


def draw(shard: int, shards: int, slots: int, quotas: np.ndarray, seed: int, known: dict) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in one shard, and in all shards before it.

    Halves the row of shards until one is left. The quotas of a half are drawn without
    replacement, seeded by the half's place, so all shards agree without exchanging anything.
    ``known`` keeps the draws that shards of one task share.
    """
    low, high, before = 0, shards, np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        if (low, high) not in known:
            size = min((middle - low) * slots, int(quotas.sum()))
            known[low, high] = deal(np.random.default_rng([seed, low, high]), quotas, size)
        left = known[low, high]
        if shard < middle:
            high, quotas = middle, left
        else:
            low, quotas, before = middle, quotas - left, before + left
    return quotas, before


def source_table(sized: DataFrame) -> pd.DataFrame:
    """Per source, in code point order with NULL last: words, target, blocks and slots."""
    grouped = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if grouped.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group the smaller ones first")
    rows = sorted(((r.source, r.source_size) for r in grouped.collect()), key=lambda r: (r[0] is None, r[0] or ""))
    out = pd.DataFrame(rows, columns=["source", "source_size"]).astype({"source": object, "source_size": np.int64})
    weights = np.resize(np.array(WEIGHTS, np.float64), len(out))
    out["target"] = targets(out["source_size"].to_numpy(), weights) if len(out) else np.zeros(0)
    out["number"] = np.arange(len(out))
    out["start"] = out["source_size"].cumsum() - out["source_size"]
    out["blocks"] = -(-out["source_size"] // BLOCK_WORDS)
    out["slots"] = np.minimum(np.round(out["target"] * out["blocks"] / np.maximum(out["source_size"], 1)), MAX_PASSES * out["blocks"]).astype(np.int64)
    return out


def slot_table(spark: SparkSession, sources: pd.DataFrame, seed: int, folder: str) -> DataFrame:
    """The mix: ``shard`` and ``slot``, with the source ``number`` and ``block`` that fills it.

    Written and read again, so that Spark knows its size when it plans joins.
    """
    quotas, blocks = sources["slots"].to_numpy(np.int64), sources["blocks"].to_numpy(np.int64)
    shards = -(-int(quotas.sum()) // SHARD_SLOTS)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for batch in batches:
            for shard in batch["id"]:
                counts, before = draw(int(shard), shards, SHARD_SLOTS, quotas, seed, known)
                number = np.repeat(np.arange(len(counts)), counts)
                block = np.zeros(len(number), np.int64)
                at = 0
                for s in np.flatnonzero(counts):
                    turn, place = np.divmod(before[s] + np.arange(counts[s]), blocks[s])
                    for k in np.unique(turn):
                        here = np.flatnonzero(turn == k)
                        block[at + here] = permuted(place[here], int(blocks[s]), int(seed * 1000 + s * MAX_PASSES + k))
                    at += counts[s]
                slot = np.random.default_rng([seed, shard]).permutation(len(number))
                yield pd.DataFrame({"shard": shard, "slot": slot, "number": number, "block": block})

    spark.range(shards).mapInPandas(fill, "shard long, slot long, number long, block long").write.parquet(f"{folder}/slots")
    return spark.read.parquet(f"{folder}/slots")


def placed_documents(docs: DataFrame, folder: str, seed: int) -> tuple[DataFrame, pd.DataFrame]:
    """Documents with their ``size`` in words and their ``offset`` in their source's row of words."""
    spark = docs.sparkSession
    # Sorted by source and id over range partitions, so a large source spreads over many tasks.
    order = [F.col("source").isNull(), F.col("source"), F.col("doc_id"), F.col("row")]
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("text").alias("row"))
    sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    sources = source_table(sized)
    parts = sized.groupBy("part").agg(F.sum("size").alias("words")).toPandas().sort_values("part")
    parts["before"] = parts["words"].cumsum() - parts["words"]
    before = F.broadcast(spark.createDataFrame(parts[["part", "before"]], "part int, before long"))  # one row per partition
    earlier = F.coalesce(F.sum("size").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = spark.createDataFrame(sources[["source", "source_size", "target", "number", "start"]].values.tolist(), "name string, source_size long, target double, number long, start long")
    placed = sized.withColumn("earlier", earlier).join(before, "part").join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))
    return placed.withColumn("offset", F.col("before") + F.col("earlier") - F.col("start")), sources


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """What the mix takes of every document.

    One row per row of ``docs`` (doc_id, text, source): ``size`` in words (0 for NULL and blank
    texts), its source's ``source_size`` and ``target``, and ``taken``, the words that the mix takes
    from it, repeats counted. A NULL source is a source of its own, last in order. Repeated rows
    count each time.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mixing")
    placed, sources = placed_documents(docs, folder, seed)
    placed.select("doc_id", "row", "size", "source_size", "target", "number", "offset").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    times = slot_table(spark, sources, seed, folder).groupBy("number", "block").agg(F.count("*").alias("times"))
    last = F.expr(f"(offset + size - 1) div {BLOCK_WORDS}")
    pieces = placed.where("size > 0").select("number", "offset", "size", F.explode(F.sequence(F.expr(f"offset div {BLOCK_WORDS}"), last)).alias("block"))
    inside = F.least(F.col("offset") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS) - F.greatest("offset", F.col("block") * BLOCK_WORDS)
    taken = pieces.join(times, ["number", "block"]).groupBy("number", "offset").agg(F.sum(inside * F.col("times")).alias("taken"))
    # Among documents with words, source and offset are a key.
    placed = placed.withColumn("key", F.when(F.col("size") > 0, F.col("offset")))
    out = placed.join(taken.withColumnRenamed("offset", "key"), ["number", "key"], "left")
    return out.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: per ``shard`` and ``slot`` the pieces of text that fill the block.

    ``part`` numbers the pieces of a block; ``doc_id`` and ``source`` say where each comes from. A
    piece keeps the white space after its words.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mixing")
    placed, sources = placed_documents(docs, folder, seed)
    keyed = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("row")).dropDuplicates(["doc_id", "source", "row"])
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("doc_id", "source", "row")]
    located = placed.where("size > 0").alias("p").join(keyed.alias("d"), same).select("p.doc_id", "p.source", "number", "offset", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = words(texts, fold_case=False)
                rows, blocks, parts = [], [], []
                for i, offset in enumerate(batch["offset"].to_numpy()[texts.first : texts.first + texts.rows]):
                    own = found.starts[found.of_row[i] : found.of_row[i + 1]]
                    block = (offset + np.arange(len(own))) // BLOCK_WORDS
                    first = np.flatnonzero(np.diff(block, prepend=-1))
                    ends = np.append(own[first[1:]], texts.offsets[i + 1])
                    rows += [texts.first + i] * len(first)
                    blocks += block[first].tolist()
                    parts += [texts.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(own[first], ends, strict=True)]
                own = batch.select(["doc_id", "source", "number", "offset"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(blocks, pa.int64()), pa.array(parts, pa.string())], [*own.schema.names, "block", "text"])

    pieces = located.mapInArrow(cut, "doc_id long, source string, number long, offset long, block long, text string")
    return slot_table(spark, sources, seed, folder).join(pieces, ["number", "block"]).select("shard", "slot", F.col("offset").alias("part"), "doc_id", "source", "text")


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
