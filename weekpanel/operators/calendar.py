"""The calendar dimension and the star join of the fact to it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpanel.functions import day_name, sunday_week_of_year
from weekpanel.schemas import CALENDAR_END, CALENDAR_START

# A calendar row is six narrow columns; this many days (about 270 years) is still a
# few megabytes, a safe broadcast.
MAX_BROADCAST_DAYS = 100_000


def date_spine(spark: SparkSession, start: _dt.date, end: _dt.date, name: str = "data") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``spark.range`` over the day offsets is split across tasks, unlike one array of
    all days exploded in a single row.
    """
    days = (end - start).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(start).alias(name))
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def build_calendar(spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """data, ano, mes, semana (Sunday weeks, 0-53), trimestre, dia_semana; sorted by day."""
    d = F.col("data")
    return (
        date_spine(spark, start, end)
        .select(
            d,
            F.year(d).cast("bigint").alias("ano"),
            F.month(d).cast("bigint").alias("mes"),
            sunday_week_of_year(d).alias("semana"),
            F.quarter(d).cast("bigint").alias("trimestre"),
            day_name(d).alias("dia_semana"),
        )
        .orderBy("data")
    )


def with_calendar(
    fact: DataFrame,
    calendar: DataFrame,
    on: str = "data_inicial",
    days: int | None = None,
) -> DataFrame:
    """Left join of the fact to the calendar on ``on = data``; unmatched rows get NULLs.

    The calendar's size is known from its bounds (``days``); it is broadcast only when
    that bound is below MAX_BROADCAST_DAYS, otherwise the planner picks the join.
    """
    cal = calendar
    if days is not None and days <= MAX_BROADCAST_DAYS:
        cal = F.broadcast(cal)
    joined = fact.join(cal, fact[on] == cal["data"], "left")
    return joined.select(*[fact[c] for c in fact.columns], *[cal[c] for c in calendar.columns if c != "data"])
