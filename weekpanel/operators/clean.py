"""Cleaning: column selection by type, disguised-NULL replacement and value filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpanel.schemas import DASH, STATION_PRODUCTS

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the text ('string') or numeric ('numeric') columns, in table order."""
    if kind == "string":
        return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if kind == "numeric":
        return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    raise ValueError(f"unknown column kind {kind!r}")


def nullify_sentinels(df: DataFrame, tokens: Sequence[str] = DASH) -> DataFrame:
    """In every text column, a cell exactly equal to one of ``tokens`` becomes NULL.

    No trimming and no substring match; other columns are untouched and the column
    order is kept. One projection, so it fuses with the scan.
    """
    text = set(columns_of_type(df, "string"))
    tokens = list(tokens)
    return df.select(
        *[
            (F.when(~F.col(c).isin(tokens) | F.col(c).isNull(), F.col(c)).alias(c) if c in text else F.col(c))
            for c in df.columns
        ]
    )


def keep_values(df: DataFrame, column: str, allowed: Iterable[str] = STATION_PRODUCTS) -> DataFrame:
    """Rows whose ``column`` is exactly one of ``allowed``; NULL never passes."""
    return df.where(F.col(column).isin(list(allowed)))


def clean_sheet(df: DataFrame, tokens: Sequence[str] = DASH, products: Iterable[str] = STATION_PRODUCTS) -> DataFrame:
    """The load's clean step: dashes to NULL, then only the station fuels.

    When no product name is a placeholder token (the usual case) the product filter
    goes first, where it reaches the Parquet scan; the result is the same.
    """
    products = list(products)
    if set(products) & set(tokens):
        return keep_values(nullify_sentinels(df, tokens), "produto", products)
    return nullify_sentinels(keep_values(df, "produto", products), tokens)
