"""Durations and date parts for wall-clock (``timestamp_ntz``) timestamps.

Values are never converted to time-zone-aware timestamps, so results are independent of the
session time zone and daylight saving transitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, dayofweek, greatest, lit, trunc

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a naive datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return exact decimal seconds from start to end; negative if end precedes start."""
    return (end - start).cast("decimal(20,6)")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return fractional days (86,400 seconds each) from start to end, as a double."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return fractional hours from start to end, as a double."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_HOUR


def rounded_days(start: Column, end: Column) -> Column:
    """Return days from start to end as a two-place decimal, rounding half away from zero."""
    return (elapsed_seconds(start, end) / SECONDS_PER_DAY).cast("decimal(14,2)")


def calendar_days(start: Column, end: Column) -> Column:
    """Return the difference in calendar days, so 23:59 to 00:01 counts as one day."""
    return datediff(end.cast("date"), start.cast("date"))


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp.cast("date")) - 1


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``month`` or ``quarter``."""
    return trunc(timestamp.cast("date"), period)


def is_out_of_order(*timestamps: Column) -> Column:
    """Check whether any non-null timestamp is strictly earlier than one listed before it."""
    out_of_order = lit(False)
    latest = timestamps[0]
    for timestamp in timestamps[1:]:
        out_of_order = out_of_order | (timestamp < latest)
        latest = greatest(latest, timestamp)
    return coalesce(out_of_order, lit(False))
