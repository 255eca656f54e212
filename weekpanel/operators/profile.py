"""Profiling of a landing: shape, real and disguised NULLs, domains, numeric summaries.

Each profile is one aggregation over all columns, not one job per column; per-column
rows come from ``inline`` of an array of structs built on the one-row result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpanel.functions import missing, nan_to_null, percent
from weekpanel.operators.clean import columns_of_type
from weekpanel.schemas import SUSPECT_TOKENS


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column: posicao, coluna, tipo, linhas (row count), colunas."""
    fields = df.schema.fields
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("bigint").alias("posicao"),
                F.lit(f.name).alias("coluna"),
                F.lit(f.dataType.simpleString()).alias("tipo"),
                F.col("linhas"),
                F.lit(len(fields)).cast("bigint").alias("colunas"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("linhas")).select(F.inline(rows))


def profile_nulls(df: DataFrame, digits: int = 2) -> DataFrame:
    """Per column with any: nulos (NULL, or NaN for doubles) and pct of all lines."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("coluna"), F.col(f"c{i}").alias("nulos"), F.col("_n").alias("_n"))
            for i, f in enumerate(fields)
        ]
    )
    return (
        counts.select(F.inline(rows))
        .where(F.col("nulos") > 0)
        .select("coluna", "nulos", percent("nulos", "_n", digits).alias("pct"))
    )


def profile_sentinels(df: DataFrame, tokens: Sequence[str] = SUSPECT_TOKENS, examples: int = 3) -> DataFrame:
    """Per text column with any: contagem of cells equal to a token, and the smallest
    ``examples`` distinct tokens found (code-point order).

    The example set per column is bounded by the token list, so ``collect_set`` holds
    at most len(tokens) values whatever the data size.
    """
    text = columns_of_type(df, "string")
    tokens = list(tokens)
    aggs = []
    for i, c in enumerate(text):
        hit = F.col(c).isin(tokens)
        aggs.append(F.count_if(hit).alias(f"n{i}"))
        aggs.append(F.collect_set(F.when(hit, F.col(c))).alias(f"s{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("coluna"),
                F.col(f"n{i}").alias("contagem"),
                F.slice(F.array_sort(F.col(f"s{i}")), 1, examples).alias("exemplos"),
            )
            for i, c in enumerate(text)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows)).where(F.col("contagem") > 0)


def profile_domains(df: DataFrame, max_values: int = 30, edge: int = 5) -> DataFrame:
    """Per text column: distintos (distinct non-NULL values) and valores, all of them in
    code-point order when there are at most ``max_values``, else the first and last ``edge``.

    Plan: unpivot to (coluna, valor), distinct (a shuffle on both, with map-side
    combine), then per column a ranked limit. ``row_number() <= k`` gets a partial
    WindowGroupLimit before its shuffle, so a column's task receives at most k rows per
    map partition, never the column's whole domain.
    """
    text = columns_of_type(df, "string")
    names = F.array(*[F.lit(c) for c in text])
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in text]))
    ).where(F.col("valor").isNotNull())
    distinct = pairs.distinct()
    counts = distinct.groupBy("coluna").agg(F.count(F.lit(1)).alias("distintos"))
    first = (
        distinct.withColumn("_r", F.row_number().over(Window.partitionBy("coluna").orderBy(F.col("valor").asc())))
        .where(F.col("_r") <= max_values)
        .select("coluna", "valor", F.col("_r").alias("_pos"))
    )
    last = (
        distinct.withColumn("_r", F.row_number().over(Window.partitionBy("coluna").orderBy(F.col("valor").desc())))
        .where(F.col("_r") <= edge)
        .select("coluna", "valor", (F.lit(1_000_000) - F.col("_r")).alias("_pos"))
    )
    picked = first.unionByName(last).join(counts, "coluna").where(
        (F.col("distintos") <= max_values) & (F.col("_pos") <= max_values)
        | (F.col("distintos") > max_values) & ((F.col("_pos") <= edge) | (F.col("_pos") > max_values))
    )
    lists = picked.groupBy("coluna").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "valor"))), lambda s: s["valor"]).alias("valores")
    )
    all_columns = df.sparkSession.range(1).select(F.explode(names).alias("coluna"))
    return (
        all_columns.join(counts, "coluna", "left")
        .join(lists, "coluna", "left")
        .select(
            "coluna",
            F.coalesce(F.col("distintos"), F.lit(0)).cast("bigint").alias("distintos"),
            F.coalesce(F.col("valores"), F.array().cast(T.ArrayType(T.StringType()))).alias("valores"),
        )
    )


def exact_percentiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75), partitions: int | None = None
) -> DataFrame:
    """Exact percentiles, interpolated linearly between closest ranks: coluna, p, valor.

    A distributed selection, so no task holds a column's whole domain: distinct values
    are counted (map-side combined), range-partitioned by (column, value) and
    checkpointed; the driver receives only each partition's count per column (P x
    columns numbers) and turns them into rank offsets; a running count within each
    partition then places every distinct value's rank span, and a join to the wanted
    ranks (two per percentile) picks the values to interpolate.
    """
    import math

    from weekpanel.sources.warehouse import shared_folder

    spark = df.sparkSession
    values = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("coluna"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in columns])
        )
    ).where(F.col("v").isNotNull())
    counts = values.groupBy("coluna", "v").agg(F.count(F.lit(1)).alias("k"))
    shared_folder(spark)
    p = partitions or spark.sparkContext.defaultParallelism
    ranged = (
        counts.repartitionByRange(p, "coluna", "v").withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    )
    totals = sorted(ranged.groupBy("_pid", "coluna").agg(F.sum("k").alias("t")).collect(), key=lambda r: r["_pid"])
    offsets, n = [], {}
    for r in totals:
        offsets.append((r["_pid"], r["coluna"], n.get(r["coluna"], 0)))
        n[r["coluna"]] = n.get(r["coluna"], 0) + r["t"]
    targets = []
    for c, total in n.items():
        for q in probs:
            h = q * (total - 1)
            for rank in {math.floor(h), math.ceil(h)}:
                targets.append((c, float(q), float(h), math.floor(h), rank))
    schema = "coluna string, p double, h double, lo long, rank long"
    if not targets:
        return spark.createDataFrame([], "coluna string, p double, valor double")
    offs = spark.createDataFrame(offsets, "_pid int, coluna string, _off long")
    wanted = spark.createDataFrame(targets, schema)
    running = Window.partitionBy("_pid", "coluna").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = ranged.join(F.broadcast(offs), ["_pid", "coluna"]).withColumn(
        "_end", F.col("_off") + F.sum("k").over(running)
    )
    hits = spans.join(F.broadcast(wanted), "coluna").where(
        (F.col("rank") >= F.col("_end") - F.col("k")) & (F.col("rank") < F.col("_end"))
    )
    picked = hits.groupBy("coluna", "p", "h", "lo").agg(
        F.max(F.when(F.col("rank") == F.col("lo"), F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("rank") != F.col("lo"), F.col("v"))).alias("v_hi"),
    )
    return picked.select(
        "coluna",
        "p",
        F.when(F.col("v_hi").isNull(), F.col("v_lo"))
        .otherwise(F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
        .alias("valor"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Per column: contagem, media, desvio (sample), minimo, q1, mediana, q3, maximo.

    NULL and NaN are left out. Count, moments and extremes come from one aggregation.
    ``exact`` quartiles come from ``exact_percentiles`` (a distributed selection);
    otherwise ``percentile_approx`` with rank error at most 1/``accuracy`` of the
    count, in bounded memory and the same single aggregation.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"d{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    quart = (
        (lambda i, k: F.col(f"q{i}")[k].cast("double"))
        if not exact
        else (lambda i, k: F.lit(None).cast("double"))
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("coluna"),
                F.col(f"n{i}").alias("contagem"),
                F.col(f"m{i}").alias("media"),
                F.col(f"d{i}").alias("desvio"),
                F.col(f"lo{i}").alias("minimo"),
                quart(i, 0).alias("q1"),
                quart(i, 1).alias("mediana"),
                quart(i, 2).alias("q3"),
                F.col(f"hi{i}").alias("maximo"),
            )
            for i, c in enumerate(columns)
        ]
    )
    summary = df.agg(*aggs).select(F.inline(rows))
    if not exact:
        return summary
    q = exact_percentiles(df, columns).groupBy("coluna").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("valor"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("valor"))).alias("mediana"),
        F.max(F.when(F.col("p") == 0.75, F.col("valor"))).alias("q3"),
    )
    return summary.drop("q1", "mediana", "q3").join(q, "coluna", "left").select(
        "coluna", "contagem", "media", "desvio", "minimo", "q1", "mediana", "q3", "maximo"
    )


def count_by(df: DataFrame, keys: Sequence[str], name: str = "contagem") -> DataFrame:
    """Rows per key combination, groups with a NULL key dropped, sorted by the keys."""
    keys = list(keys)
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).orderBy(*keys)


def preview(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-k per partition, then a merge of k-sized lists."""
    return df.orderBy(*order).limit(n)
