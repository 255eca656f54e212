"""A uniform shuffle of documents into shards whose sizes are exact.

How many rows each partition sends to each shard is drawn first, as a random matrix whose rows add
up to the partitions' sizes and whose columns add up to the shards' sizes. Each partition permutes
its rows and deals them out by its line of the matrix; the rows are exchanged; and each shard
permutes what it received. A task derives its line of the matrix by itself from the partitions'
sizes, and every draw depends on the seed and its place alone, so a lost task repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.llm.draws import deal, permuted
from weekpanel.sources.warehouse import new_run_folder

SHARDS = 8
TASK_ROWS = 20_000  # rows of a shard that travel to one task


def sent(part: int, sizes: np.ndarray, room: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that a partition sends to each shard, and rows that all partitions before it send there.

    Halves the partitions until one is left. A half's draw is seeded by its place, so all tasks agree.
    """
    low, high, before = 0, len(sizes), np.zeros_like(room)
    while high - low > 1:
        middle = (low + high) // 2
        left = deal(np.random.default_rng([seed, low, high]), room, int(sizes[low:middle].sum()))
        if part < middle:
            high, room = middle, left
        else:
            low, room, before = middle, room - left, before + left
    return room, before


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Every row of ``docs``, as ``document``, with its ``shard`` and its ``slot`` in it, both from 0.

    Shards differ by one row at most, and slots have no gaps. Rows of a shard lie in order of slots.
    Repeated rows and rows without a text or an id are rows like any other, and equal rows are parted
    like different ones. With fewer rows than shards the last shards are empty. The same stored rows
    in the same partitions give the same shuffle.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "sharding")
    # Written once, so that a row keeps its partition and its place there whatever is computed again.
    docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    part = F.shiftrightunsigned("row", 33)
    counted = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).toPandas()  # one row per partition
    sizes = np.zeros(int(counted["part"].max()) + 1 if len(counted) else 1, np.int64)
    sizes[counted["part"]] = counted["n"]
    room = np.full(shards, sizes.sum() // shards)
    room[: sizes.sum() % shards] += 1

    @F.pandas_udf("shard int, slot long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        line = lru_cache(maxsize=4)(lambda part: sent(part, sizes, room, seed))
        for rows in batches:
            rows = rows.to_numpy()
            shard, slot = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int64)
            for part in np.unique(rows >> 33):
                own = np.flatnonzero(rows >> 33 == part)
                counts, before = line(int(part))
                ends = np.cumsum(counts)
                at = permuted(rows[own] & ((1 << 33) - 1), int(sizes[part]), seed * 1_000_003 + int(part) + shards)
                shard[own] = np.searchsorted(ends, at, "right")
                slot[own] = (before + counts - ends)[shard[own]] + at
            for s in np.unique(shard):
                own = np.flatnonzero(shard == s)
                slot[own] = permuted(slot[own], int(room[s]), seed * 1_000_003 + int(s))
            yield pd.DataFrame({"shard": shard, "slot": slot})

    dealt = placed.withColumn("to", place("row")).select("document", "to.shard", "to.slot")
    return dealt.repartition("shard", F.expr(f"slot div {TASK_ROWS}")).sortWithinPartitions("shard", "slot")


def documents_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table in eight shards with equal numbers of rows."""
    dealt = shuffle_into_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    text = F.coalesce("document.text", F.lit(""))
    return dealt.select(
        "document.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
