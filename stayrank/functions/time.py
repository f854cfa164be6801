"""Calendar values of stored timestamps, taken in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant (identity when the session runs in UTC)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))
