"""Normalization to the staging schema, deduplication and the upsert (MERGE) into staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpanel.functions import as_date, nan_to_null, safe_money
from weekpanel.schemas import STAGING_COLUMNS, STAGING_KEYS


def normalize(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project, rename and cast landing lines to the 10 staging columns.

    ``keep`` passes extra columns through (e.g. the ordering columns of ``dedup``).
    """
    return df.select(
        as_date("data_inicial").alias("data_inicial"),
        as_date("data_final").alias("data_final"),
        F.col("regiao"),
        F.col("estado"),
        F.col("produto"),
        F.col("numero_de_postos_pesquisados").alias("num_postos"),
        F.upper("unidade_de_medida").alias("unidade_medida"),
        nan_to_null("preco_medio_revenda").alias("preco_medio_revenda"),
        safe_money("preco_medio_distribuicao").alias("preco_medio_distribuicao"),
        safe_money("margem_media_revenda").alias("margem_media_revenda"),
        *[F.col(c) for c in keep],
    )


NEWEST_GROUPS = 1 << 17  # a broadcast of 4 MB at most

# Preference among lines of one key: latest start time, latest delivery, then the
# fullest payload, then the latest sheet row. Descending, NULLs last.
PAYLOAD_ORDER = ["num_postos", "preco_medio_revenda", "preco_medio_distribuicao", "margem_media_revenda"]


def dedup(df: DataFrame, keys: Sequence[str], order: Sequence, repeated: bool = True) -> DataFrame:
    """One row per key: the first in ``order``. NULL is a key value of its own.

    ``row_number() ... = 1`` lets Spark place a partial WindowGroupLimit before the
    shuffle, so each map task ships at most one row per key (a map-side combine that
    also tames hot keys). For that it sorts all rows of a task. Where few keys are
    ``repeated`` it would ship nearly as many rows, so the comparison is one that Spark
    leaves after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    first = F.col("_rn") == 1 if repeated else F.col("_rn").eqNullSafe(F.lit(1))
    return df.withColumn("_rn", F.row_number().over(w)).where(first).drop("_rn")


def without_outdated(lines: DataFrame) -> DataFrame:
    """Leaves out lines that a later delivery (``_landed``) of the same start time, state and
    product replaces, so that few are left to sort.

    The newest delivery of each is found by hashing. To keep what is broadcast small, however many
    there are, they share ``NEWEST_GROUPS`` groups, and a group's earliest one decides: some outdated
    lines may stay, but no other line is left out.
    """
    group = F.pmod(F.xxhash64("_ts", "estado", "produto"), F.lit(NEWEST_GROUPS)).alias("_group")
    newest = lines.groupBy("_ts", "estado", "produto").agg(F.max("_landed").alias("_newest"))
    newest = newest.groupBy(group).agg(F.min("_newest").alias("_newest"))
    outdated = F.coalesce(F.col("_landed") < F.col("_newest"), F.lit(False))
    return lines.withColumn("_group", group).join(F.broadcast(newest), "_group", "left").where(~outdated).drop("_group", "_newest")


def dedup_lines(
    lines: DataFrame, files: DataFrame | None, load_order: str | None = None, keep: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Normalize cleaned landing lines and keep one row per (week, state, product), or one per
    key and value of the columns ``within`` (``file_id``: one per workbook that has the key).

    Order: ``load_order`` descending if given (a later load wins outright), then the
    raw start time, the file's landing time (NULL last), file_id, the payload
    columns and sheet_row, all descending with NULLs last. ``keep`` names ordering
    columns of the chosen line to return as well (``file_id``, ``sheet_row``).
    """
    extra = ["_ts", "file_id", "sheet_row"] + ([load_order] if load_order else [])
    with_ts = lines.withColumn("_ts", F.col("data_inicial"))
    if files is not None:
        with_ts = with_ts.join(files.select("file_id", F.col("landed_at").alias("_landed")), "file_id", "left")
        extra.append("_landed")
        if not load_order and not within:
            with_ts = without_outdated(with_ts)
    else:
        with_ts = with_ts.withColumn("_landed", F.lit(None).cast("timestamp"))
        extra.append("_landed")
    norm = normalize(with_ts, keep=extra)
    order = ([F.col(load_order).desc()] if load_order else []) + [
        F.col("_ts").desc_nulls_last(),
        F.col("_landed").desc_nulls_last(),
        F.col("file_id").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in PAYLOAD_ORDER],
        F.col("sheet_row").desc_nulls_last(),
    ]
    return dedup(norm, [*STAGING_KEYS, *within], order, repeated=not within).select(*STAGING_COLUMNS, *keep)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = STAGING_KEYS) -> DataFrame:
    """MERGE without a transactional catalog: matched keys take every source value
    (NULLs included), source-only keys are inserted, target-only rows kept, none deleted.

    Keys compare with ``=``, so a NULL key never matches. The source (a batch) is
    usually small: the anti join then broadcasts it and the target is never shuffled.
    Both sides must have unique keys. The source is read twice; persist one that is
    costly to compute.
    """
    cols = target.columns
    kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*cols).unionByName(source.select(*cols))


def changed_rows(target: DataFrame, source: DataFrame, keys: Sequence[str] = STAGING_KEYS) -> DataFrame:
    """The source rows that would change the target, with ``situacao``: 'nova' if the target lacks
    the key, 'alterada' if another column differs. NULL equals only NULL. Keys are unique."""
    values = [c for c in target.columns if c not in keys]
    held = target.select(*keys, F.struct(*values).alias("_held"))
    compared = source.select(*target.columns).join(held, list(keys), "left")
    changed = compared.where(~F.struct(*values).eqNullSafe(F.col("_held")))
    return changed.select(*target.columns, F.when(F.col("_held").isNull(), "nova").otherwise("alterada").alias("situacao"))
