"""High-water-mark loading: read the mark, keep newer lines, compute the next control row."""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.functions import midnight
from weekpanel.schemas import CONTROL_SCHEMA, DEFAULT_WATERMARK


def _missing_table(exc: AnalysisException) -> bool:
    condition = exc.getCondition() or ""
    return condition in {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}


def read_control(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The control table at ``path``, or None when it does not exist.

    Only a missing table is tolerated; any other read error propagates, so a
    transient fault can never silently reload the whole history.
    """
    if path is None:
        return None
    try:
        return spark.read.schema(CONTROL_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if _missing_table(exc):
            return None
        raise


def watermark_frame(
    spark: SparkSession, control: DataFrame | None, default: _dt.date = DEFAULT_WATERMARK
) -> DataFrame:
    """One row, ``marca``: the greatest stored date, or ``default`` if there is none."""
    if control is None:
        return spark.range(1).select(F.lit(default).alias("marca"))
    return control.agg(F.coalesce(F.max("ultima_data_carregada"), F.lit(default)).alias("marca"))


def read_watermark(
    spark: SparkSession, control: DataFrame | None, default: _dt.date = DEFAULT_WATERMARK
) -> _dt.date:
    """The watermark as a Python date (a one-row aggregate)."""
    return watermark_frame(spark, control, default).first()["marca"]


def newer_than(df: DataFrame, watermark: _dt.date, column: str = "data_inicial") -> DataFrame:
    """Lines strictly later than the watermark at 00:00; NULL dates drop.

    The mark is a folded literal, so the comparison reaches the Parquet scan.
    """
    return df.where(F.col(column) > midnight(watermark))


def newest_week(batch: DataFrame, column: str = "data_inicial") -> _dt.date | None:
    """The newest week start of a batch as a date (a one-row aggregate), or None if empty."""
    return batch.agg(F.max(F.to_date(column)).alias("nova")).first()["nova"]


def advance(stored: _dt.date | None, newest: _dt.date | None) -> _dt.date | None:
    """The mark never moves backwards: the greater of the stored and the new date."""
    if newest is None:
        return stored
    return newest if stored is None else max(stored, newest)


def next_control_row(
    spark: SparkSession,
    batch: DataFrame,
    control: DataFrame | None,
    now: F.Column | None = None,
) -> DataFrame:
    """The control row after loading ``batch``.

    Empty batch: the stored row unchanged (or no row when there is none). Otherwise
    one row whose date is the greater of the stored one and the batch's newest week,
    stamped with ``now`` (the current time unless given).
    """
    newest = newest_week(batch)
    if newest is None:
        if control is None:
            return spark.createDataFrame([], CONTROL_SCHEMA)
        return control.select(*CONTROL_SCHEMA.fieldNames())
    stored = None if control is None else control.agg(F.max("ultima_data_carregada")).first()[0]
    return control_row(spark, advance(stored, newest), now)


def control_row(spark: SparkSession, mark: _dt.date, now: F.Column | None = None) -> DataFrame:
    now = F.current_timestamp() if now is None else now
    return spark.range(1).select(
        F.lit(mark).alias("ultima_data_carregada"), now.cast("timestamp").alias("atualizado_em")
    )
