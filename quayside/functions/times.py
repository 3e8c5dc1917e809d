"""Arithmetic on TIMESTAMP_NTZ values, independent of the session time zone and its DST transitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    weekday,
    year,
)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20, 6)")


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return make_timestamp_ntz(
        year(ts_col), month(ts_col), day(ts_col), hour(ts_col), lit(0), lit(0)
    )


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))
