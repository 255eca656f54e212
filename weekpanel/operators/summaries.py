"""Weekly summaries of the landing that add up to a profile of any span of time.

A summary holds counts, extremes and two sketches of a column's values in one week: one for the
number of different values (HyperLogLog) and one for quantiles (KLL). Sketches merge, so new lines
add rows of their own and old lines are never read again.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpanel.functions import missing
from weekpanel.schemas import SHEET_MEASURES

DISTINCT_BITS = 14  # standard error of distinct counts: 0.8 per cent
QUANTILE_SIZE = 800  # error of a quantile's rank: 0.4 per cent, with 99 per cent confidence
QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}

SUMMARY_SCHEMA = "semana date, coluna string, linhas long, ausentes long, distintos binary, quantis binary, minimo double, maximo double"


def weekly_summaries(lines: DataFrame) -> DataFrame:
    """One row per day on which a survey week starts and column: ``linhas``, ``ausentes`` (NULL or
    NaN), the two sketches, and the extremes of numeric columns.

    One aggregation, combined in each task before the shuffle.
    """
    text = [f.name for f in lines.schema if isinstance(f.dataType, T.StringType)]
    types = {f.name: f.dataType for f in lines.schema}
    columns = [*SHEET_MEASURES, *text]

    def figures(c: str) -> Column:
        there = F.when(~missing(c, types[c]), F.col(c))
        nothing = F.lit(None)
        if c in text:
            numeric = [nothing.cast("binary"), nothing.cast("double"), nothing.cast("double")]
        else:
            number = there.cast("double") + F.lit(0.0)  # -0.0 and 0.0 are one value
            numeric = [F.call_function("kll_sketch_agg_double", number, F.lit(QUANTILE_SIZE)), F.min(number), F.max(number)]
            there = number.cast("string")
        sketches = [F.count_if(missing(c, types[c])), F.hll_sketch_agg(there, DISTINCT_BITS), *numeric]
        names = ["ausentes", "distintos", "quantis", "minimo", "maximo"]
        return F.struct(F.lit(c).alias("coluna"), *[x.alias(n) for x, n in zip(sketches, names, strict=True)])

    weeks = lines.groupBy(F.to_date("data_inicial").alias("semana")).agg(F.count("*").alias("linhas"), F.array(*[figures(c) for c in columns]).alias("colunas"))
    return weeks.select("semana", "linhas", F.inline("colunas")).select("semana", "coluna", "linhas", "ausentes", "distintos", "quantis", "minimo", "maximo")


def add_summaries(lines: DataFrame, path: str, run: str) -> None:
    """Adds the summaries of newly landed lines; a run that is repeated replaces its own."""
    weekly_summaries(lines).write.mode("overwrite").parquet(f"{path}/carga={run}")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def yearly_profile(summaries: DataFrame) -> DataFrame:
    """Per year and column: lines, missing values, different values (within 5 per cent), exact
    extremes and quartiles (within 1 per cent of their rank); ``ano`` is NULL for undated lines."""
    merged = summaries.groupBy(F.year("semana").cast("bigint").alias("ano"), "coluna").agg(
        *[F.sum(c).alias(c) for c in ("linhas", "ausentes")],
        F.hll_sketch_estimate(F.hll_union_agg("distintos")).alias("distintos"),
        F.call_function("kll_merge_agg_double", F.col("quantis")).alias("quantis"),
        F.min("minimo").alias("minimo"),
        F.max("maximo").alias("maximo"),
    )
    quartiles = [
        F.when(F.col("minimo").isNotNull(), F.call_function("kll_sketch_get_quantile_double", F.col("quantis"), F.lit(p))).alias(name)
        for name, p in QUARTILES.items()
    ]
    return merged.select("ano", "coluna", "linhas", "ausentes", "distintos", "minimo", *quartiles, "maximo")
