"""Analyses on the fact table: state rankings, regional trends, price moves, regional gaps.

Every mean is the unweighted mean of ``preco_medio_revenda`` (each week counts once;
NULL prices ignored). Aggregations come first, so windows and sorts run over the few
rows of the grouped result, never over the fact itself.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpanel.functions import nan_to_null
from weekpanel.operators.quality import failure_count, price_rules
from weekpanel.schemas import ETHANOL, REGULAR_PETROL, STAGING_COLUMNS, STAGING_KEYS, STATES, STATION_PRODUCTS

PRICE = "preco_medio_revenda"


def _ranked(df: DataFrame, by: Sequence[str], k: int | None, value: str = "preco_medio") -> DataFrame:
    """posicao 1..k within ``by`` groups, by value descending, ties by estado ascending."""
    order = [F.col(value).desc_nulls_last(), F.col("estado").asc_nulls_last()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn("posicao", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("posicao") <= k) if k is not None else ranked


def rank_states(
    fact: DataFrame,
    product: str | None = REGULAR_PETROL,
    k: int = 3,
    period: str | None = None,
    per_product: bool = False,
) -> DataFrame:
    """The ``k`` dearest states by mean retail price, overall or per year / per product.

    ``period='year'`` ranks within each calendar year of data_inicial (column ``ano``);
    ``per_product`` ranks within each product. Without a grouping the ranking is a
    top-k (TakeOrderedAndProject) over the per-state means.
    """
    rows = fact if product is None else fact.where(F.col("produto") == F.lit(product))
    keys: list = []
    if per_product:
        keys.append(F.col("produto"))
    if period == "year":
        keys.append(F.year("data_inicial").cast("bigint").alias("ano"))
    elif period is not None:
        raise ValueError(f"unknown period {period!r}")
    means = rows.groupBy(*keys, "estado").agg(F.avg(PRICE).alias("preco_medio"))
    by = [c for c in means.columns if c in ("produto", "ano")]
    if not by:
        top = means.orderBy(F.col("preco_medio").desc_nulls_last(), F.col("estado").asc_nulls_last()).limit(k)
        return _ranked(top, [], None).select("posicao", "estado", "preco_medio")
    return _ranked(means, by, k).select(*by, "posicao", "estado", "preco_medio")


def regional_trend(fact: DataFrame, product: str = REGULAR_PETROL) -> DataFrame:
    """Monthly mean price per region (regiao, ano, mes, preco_medio, linhas); NULL regions left out."""
    return (
        fact.where((F.col("produto") == F.lit(product)) & F.col("regiao").isNotNull())
        .groupBy(
            "regiao",
            F.year("data_inicial").cast("bigint").alias("ano"),
            F.month("data_inicial").cast("bigint").alias("mes"),
        )
        .agg(F.avg(PRICE).alias("preco_medio"), F.count(F.lit(1)).alias("linhas"))
    )


def regional_peaks(trend: DataFrame) -> DataFrame:
    """Per region, the month with the highest mean; equal means go to the earliest month.

    ``max_by`` over a struct ordered (price, -year, -month) is one partial aggregation.
    """
    best = trend.groupBy("regiao").agg(
        F.max_by(
            F.struct("ano", "mes", "preco_medio"),
            F.struct(F.col("preco_medio"), -F.col("ano"), -F.col("mes")),
        ).alias("b")
    )
    return best.select("regiao", "b.ano", "b.mes", "b.preco_medio")


def price_changes(trend: DataFrame) -> DataFrame:
    """Change against the region's previous month in the series (the preceding row)."""
    w = Window.partitionBy("regiao").orderBy("ano", "mes")
    prev = F.lag("preco_medio").over(w)
    return trend.select(
        "regiao",
        "ano",
        "mes",
        "preco_medio",
        (F.col("preco_medio") - prev).alias("variacao"),
        (F.try_divide(F.col("preco_medio") - prev, prev) * F.lit(100.0)).alias("variacao_pct"),
    )


def largest_moves(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest |variacao|; ties by regiao, ano, mes ascending."""
    top = (
        changes.where(F.col("variacao").isNotNull())
        .orderBy(F.abs("variacao").desc(), "regiao", "ano", "mes")
        .limit(k)
    )
    w = Window.orderBy(F.abs("variacao").desc(), "regiao", "ano", "mes")
    return top.select(
        F.row_number().over(w).cast("bigint").alias("posicao"),
        "regiao",
        "ano",
        "mes",
        "preco_medio",
        "variacao",
        "variacao_pct",
    )


def regional_gap(fact: DataFrame, product: str = REGULAR_PETROL, a: str = "NORTE", b: str = "SUL") -> DataFrame:
    """Per week with rows of both regions: mean of ``a``, mean of ``b`` and their difference.

    Conditional averages in one aggregation by week; no self join.
    """
    rows = fact.where((F.col("produto") == F.lit(product)) & F.col("regiao").isin(a, b))
    in_a = F.col("regiao") == F.lit(a)
    in_b = F.col("regiao") == F.lit(b)
    weekly = rows.groupBy("data_inicial").agg(
        F.avg(F.when(in_a, F.col(PRICE))).alias("norte"),
        F.avg(F.when(in_b, F.col(PRICE))).alias("sul"),
        F.count_if(in_a).alias("_na"),
        F.count_if(in_b).alias("_nb"),
    )
    return weekly.where((F.col("_na") > 0) & (F.col("_nb") > 0)).select(
        "data_inicial", "norte", "sul", (F.col("norte") - F.col("sul")).alias("diferenca")
    )


def gap_before_after(gap: DataFrame, split: _dt.date) -> DataFrame:
    """Two rows, 'antes' (weeks before ``split``) and 'depois' (on or after): weeks and mean gap."""
    before = F.col("data_inicial") < F.lit(split)
    after = F.col("data_inicial") >= F.lit(split)
    agg = gap.agg(
        F.count_if(before).alias("nb"),
        F.avg(F.when(before, F.col("diferenca"))).alias("mb"),
        F.count_if(after).alias("na"),
        F.avg(F.when(after, F.col("diferenca"))).alias("ma"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("antes").alias("periodo"), F.col("nb").alias("semanas"), F.col("mb").alias("diferenca_media")),
                F.struct(F.lit("depois").alias("periodo"), F.col("na").alias("semanas"), F.col("ma").alias("diferenca_media")),
            )
        )
    )


def coverage(fact: DataFrame) -> DataFrame:
    """Rows, distinct states, products and weeks, and the first and last week."""
    return fact.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("estado").alias("estados"),
        F.count_distinct("produto").alias("produtos"),
        F.count_distinct("data_inicial").alias("semanas"),
        F.min("data_inicial").alias("inicio"),
        F.max("data_inicial").alias("fim"),
    )


def delivery_lag(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per registered workbook: its newest survey week and the whole days from that
    week's end (start + 6 days) to its landing; NULL for a workbook without dated lines.

    One partial aggregation by file over the lines, then a join to the register.
    """
    newest = lines.groupBy("file_id").agg(
        F.max(F.to_date("data_inicial")).alias("semana"), F.count(F.lit(1)).alias("linhas")
    )
    # The day in UTC, whatever the session's time zone.
    landed = F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone()))
    return files.select("file_id", "file_name", "landed_at").join(newest, "file_id", "left").select(
        "file_id",
        "file_name",
        "landed_at",
        F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
        "semana",
        F.datediff(landed, F.date_add("semana", 6)).cast("bigint").alias("dias_apos_semana"),
    )


def price_revisions(lines: DataFrame) -> DataFrame:
    """Keys (week, state, product) whose retail price differs between deliveries.

    entregas: distinct files that carried the key; precos: distinct prices; minimo,
    maximo: the price range. Lines that break a rule of the load gate do not count, and
    two prices within one delivery are no revision.
    """
    keyed = lines.where(failure_count(lines, price_rules()) == 0).select(
        F.to_date("data_inicial").alias("data_inicial"), "estado", "produto", "file_id", F.col("preco_medio_revenda").alias("p")
    )
    return (
        keyed.groupBy("data_inicial", "estado", "produto")
        .agg(
            F.count_distinct("file_id").alias("entregas"),
            F.count_distinct("p").alias("precos"),
            F.min("p").alias("minimo"),
            F.max("p").alias("maximo"),
        )
        .where((F.col("precos") > 1) & (F.col("entregas") > 1))
    )


def price_breakdown(fact: DataFrame) -> DataFrame:
    """Monthly means of retail price, wholesale price and margin per product, over the rows
    that have all three, and the margin's share of the retail price in percent."""
    parts = {"revenda": PRICE, "distribuicao": "preco_medio_distribuicao", "margem": "margem_media_revenda"}
    rows = fact.select(
        "produto",
        F.year("data_inicial").cast("bigint").alias("ano"),
        F.month("data_inicial").cast("bigint").alias("mes"),
        *[nan_to_null(F.col(c).cast("double")).alias(name) for name, c in parts.items()],
    ).dropna(subset=list(parts))
    means = rows.groupBy("produto", "ano", "mes").agg(F.count(F.lit(1)).alias("linhas"), *[F.avg(c).alias(c) for c in parts])
    return means.withColumn("margem_pct", F.try_divide("margem", "revenda") * F.lit(100.0))


def price_ratio(fact: DataFrame, product: str = ETHANOL, base: str = REGULAR_PETROL) -> DataFrame:
    """Weekly price of ``product`` divided by that of ``base``, per state and calendar year.

    ``semanas`` weeks with both prices, the mean and the lowest ratio, and the earliest week that has
    the lowest. Prices that are missing or not above 0 do not count.
    """
    price = F.col(PRICE)
    priced = fact.where(F.col("produto").isin(product, base) & (price > 0) & ~F.isnan(price))
    weeks = priced.groupBy("data_inicial", "estado").agg(
        F.max(F.when(F.col("produto") == product, price)).alias("a"), F.max(F.when(F.col("produto") == base, price)).alias("b")
    )
    ratios = weeks.where("a is not null and b is not null").withColumn("razao", F.col("a") / F.col("b"))
    best = F.min(F.struct("razao", "data_inicial")).alias("melhor")
    by_year = ratios.groupBy("estado", F.year("data_inicial").cast("bigint").alias("ano")).agg(F.count("*").alias("semanas"), F.avg("razao").alias("razao_media"), best)
    return by_year.select("estado", "ano", "semanas", "razao_media", F.col("melhor.razao").alias("razao_minima"), F.col("melhor.data_inicial").alias("melhor_semana"))


def survey_gaps(fact: DataFrame, states: Sequence[str] = STATES, products: Sequence[str] = STATION_PRODUCTS) -> DataFrame:
    """Unbroken runs of weeks without a row, per expected state and product.

    Expected weeks are every seventh day from the first to the last week of the fact. Each
    series gets a week before and one after that span, so a gap is always a distance between
    two neighbours, and a series without any row is one gap.
    """
    first, last = fact.agg(F.min("data_inicial"), F.max("data_inicial")).first()
    if first is None:
        return fact.sparkSession.createDataFrame([], "estado string, produto string, inicio date, fim date, semanas bigint")
    end = first + _dt.timedelta(days=(last - first).days // 7 * 7 + 7)
    series = [(s, p, day) for s in states for p in products for day in (first - _dt.timedelta(days=7), end)]
    edges = fact.sparkSession.createDataFrame(series, "estado string, produto string, semana date")
    surveyed = fact.where(
        F.col("estado").isin(list(states)) & F.col("produto").isin(list(products)) & (F.datediff("data_inicial", F.lit(first)) % 7 == 0)
    ).select("estado", "produto", F.col("data_inicial").alias("semana"))
    following = F.lead("semana").over(Window.partitionBy("estado", "produto").orderBy("semana"))
    weeks = surveyed.distinct().union(edges).withColumn("seguinte", following)
    return weeks.where(F.datediff("seguinte", "semana") > 7).select(
        "estado",
        "produto",
        F.date_add("semana", 7).alias("inicio"),
        F.date_sub("seguinte", 7).alias("fim"),
        (F.datediff("seguinte", "semana") / 7 - 1).cast("bigint").alias("semanas"),
    )


def missed_revisions(delivered: DataFrame, staging: DataFrame) -> DataFrame:
    """Delivered keys that staging lacks or holds with other values.

    ``delivered`` has staging's columns and ``file_id``, one row per key. ``colunas`` names
    the columns that differ, all of them if staging lacks the key. NULL equals only NULL.
    """
    values = [c for c in STAGING_COLUMNS if c not in STAGING_KEYS]
    # Staging rows that repeat are one.
    staged = staging.distinct().select(*STAGING_KEYS, F.struct(*values).alias("staged"))
    differing = [F.when(F.col("staged").isNull() | ~F.col(c).eqNullSafe(F.col(f"staged.{c}")), F.lit(c)) for c in values]
    return (
        delivered.join(staged, STAGING_KEYS, "left")
        .withColumn("colunas", F.array_compact(F.array(*differing)))
        .where(F.size("colunas") > 0)
        .select(
            *STAGING_KEYS,
            F.col("staged").isNotNull().alias("em_staging"),
            "colunas",
            F.col(f"staged.{PRICE}").alias("preco_staging"),
            F.col(PRICE).alias("preco_entregue"),
            "file_id",
        )
    )
