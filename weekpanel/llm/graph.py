"""Connected components of links between integer ids, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60
BROADCAST_LINKS = 500_000  # up to 8 MB of ids; longer tables are joined by a shuffle


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has integer columns ``a`` and ``b``. Each step first hangs an id's smaller
    neighbours under its smallest one, then the larger ones too, until every component is a
    star around its smallest id (a logarithmic number of steps). In a large component most ids
    have links to the same few others, so the first half of a step leaves about one link for each
    id. Steps are aggregations and equi-joins, so an id with very many links is split like any
    skewed join. Every step is written below ``folder``; a lost executor costs at most one step.

    Returns ``id`` and ``component`` for ids that are not the smallest of their component.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for step in range(MAX_STEPS):
        path = f"{folder}/step-{step}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        # Stars: every id hangs under one other, and nothing hangs under an id that hangs itself.
        ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("under")), F.struct(F.col("b").alias("id"), F.lit(0).alias("under")))))
        ends = ends.groupBy("id").agg(F.sum("under").alias("under"), F.min("under").alias("above"))
        open_ids, count = ends.agg(F.count_if((F.col("under") > 1) | ((F.col("under") == 1) & (F.col("above") == 0))), F.coalesce(F.sum("under"), F.lit(0))).first()
        if not open_ids:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))

        def lowest(pairs: DataFrame, small: bool = count <= BROADCAST_LINKS) -> DataFrame:
            found = pairs.groupBy("a").agg(F.min("b").alias("low"))
            return F.broadcast(found) if small else found

        # In every link ``a`` is the larger id.
        others = edges.join(lowest(edges), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = edges.groupBy("a").agg(F.min("b").alias("b")).union(others).distinct()
        hung.write.parquet(f"{path}-hung")  # used twice below
        hung = spark.read.parquet(f"{path}-hung")
        above = lowest(hung).withColumnRenamed("a", "b")
        edges = hung.join(above, "b", "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
    raise RuntimeError(f"links did not settle within {MAX_STEPS} steps")
