"""Zone-free time arithmetic on wall-clock timestamps.

Schedule deviations and running times count clock boundaries crossed: 08:00:59 to 08:01:00 is one
minute and one second, the same as truncating both times to the unit and subtracting. The inputs are
``timestamp_ntz`` (local wall-clock time, no zone), so the arithmetic works on calendar fields and
never converts to an instant: the answer does not depend on the session time zone, and a
daylight-saving change inside an interval does not shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _days_between(start: Column, end: Column) -> Column:
    return F.datediff(end.cast("date"), start.cast("date")).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; negative when ``end`` is earlier.
    Null when either is null."""
    return (
        _days_between(start, end) * 1440
        + (F.hour(end) - F.hour(start)) * 60
        + (F.minute(end) - F.minute(start))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``; fractions of a second never count.
    Null when either is null."""
    return minutes_between(start, end) * 60 + (F.second(end) - F.second(start))


def time_of_day(ts: Column) -> Column:
    """Wall-clock time of day as ``HH:mm:ss`` text, fractions dropped; null for a null timestamp."""
    return F.when(
        ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))
    )


def clock_seconds(ts: Column) -> Column:
    """Wall-clock time as whole seconds since the start of 1970, fractions dropped; null for a null timestamp."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), ts)
