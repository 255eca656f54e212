"""Scalar column expressions."""

from weekpanel.functions.columns import (
    as_date,
    as_text,
    day_name,
    midnight,
    missing,
    nan_to_null,
    percent,
    safe_money,
    sunday_week_of_year,
    week_start,
)

__all__ = [
    "as_date",
    "as_text",
    "day_name",
    "midnight",
    "missing",
    "nan_to_null",
    "percent",
    "safe_money",
    "sunday_week_of_year",
    "week_start",
]
