"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpanel.schemas import MONEY

# A plain decimal number with an optional sign: '2.587', '-0.069', '3', '.5'.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(c: str | Column) -> Column:
    """DATE(x): the calendar day of a timestamp."""
    return F.to_date(col_of(c))


def midnight(day: _dt.date | str) -> Column:
    """A day as a timestamp without time zone at 00:00, folded to a literal."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(day).cast(T.TimestampNTZType())


def missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating-point columns (Spark keeps NaN apart from NULL)."""
    c = col_of(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def safe_money(c: str | Column) -> Column:
    """Text to decimal(38,9) when, trimmed, it is a plain decimal number; else NULL.

    Decimal commas, placeholders and exponents give NULL instead of failing the job.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY))


def sunday_week_of_year(d: str | Column) -> Column:
    """Week of the year with weeks starting on Sunday: days before the first Sunday are week 0.

    This is strftime's %U, not the ISO week of ``weekofyear``.
    """
    d = col_of(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("bigint")


def day_name(d: str | Column) -> Column:
    """Full English day name ('Sunday')."""
    return F.date_format(col_of(d), "EEEE")


def week_start(d: str | Column) -> Column:
    """The Sunday on or before a day."""
    d = col_of(d)
    return F.date_sub(F.to_date(d), F.dayofweek(d) - F.lit(1))


def percent(n: str | Column, total: str | Column, digits: int = 2) -> Column:
    """n / total x 100, rounded with halves to even."""
    return F.bround(F.try_divide(col_of(n).cast("double"), col_of(total)) * F.lit(100.0), digits)


def as_text(c: str | Column) -> Column:
    """A value as text; doubles in their shortest decimal form ('0.0', '-1.0')."""
    return col_of(c).cast("string")
