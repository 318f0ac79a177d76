"""Tiny transit tables built by a test: a full calendar, a few routes, patterns and types, and only
the fact rows the test passes. Route, stop and fare type names are made up for the tests."""

from __future__ import annotations

import calendar as cal
import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from headway.sources.schemas import TABLES
from headway.sources.tables import TransitData

ROUTE_KEY = 1  # short name "10", one of the report routes
OTHER_ROUTE_KEY = 3  # short name "99", outside the report routes
INBOUND_PATTERN = 100
REVENUE_TYPE = 1


def date_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def _calendar_rows() -> list[tuple]:
    rows, d = [], dt.date(2025, 11, 1)
    while d <= dt.date(2027, 1, 31):
        rows.append(
            (date_key(d), d, d.year, d.month, cal.month_name[d.month], cal.day_name[d.weekday()])
        )
        d += dt.timedelta(days=1)
    return rows


REFERENCE_ROWS = {
    "route": [(1, "10", "Harbor – Uptown"), (3, "99", "Shuttle")],
    "direction": [(1, "Inbound"), (2, "Outbound")],
    "trip_pattern": [(100, 1, 1, "10 inbound"), (101, 1, 2, "10 outbound"), (300, 3, 1, "99")],
    "pattern_point": [(1000, 100, 1, "S1", True), (1001, 100, 2, "S2", False)],
    "block_item_type": [(1, 2, "Revenue trip"), (2, 5, "Deadhead")],
    "fare_type": [(k, f"Fare type {k}") for k in range(1, 27)],
}


def tiny_data(spark: SparkSession, **facts: list[tuple]) -> TransitData:
    """TransitData over the fixed reference rows and the given fact rows (others empty)."""
    rows = {"calendar": _calendar_rows(), **REFERENCE_ROWS, **facts}
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLES.items()}
    return TransitData(spark, frames)


def at(day: dt.date, hhmm: str, second: int = 0) -> dt.datetime:
    h, m = int(hhmm[:2]), int(hhmm[2:])
    return dt.datetime(day.year, day.month, day.day, h, m, second)


def miles(x: float | None) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def visit(
    key, day, trip, boards, *, load=5, pattern=INBOUND_PATTERN, in_between=0, stop=("S1", "First Street"),
    point=1000, wheelchair=0, departs=True,
):
    """A stop visit on ``day`` with the given boardings, arriving on time at 08:00; departure
    times are null when ``departs`` is false."""
    t = at(day, "0800")
    d = t if departs else None
    return (
        key, date_key(day), ROUTE_KEY, "10", pattern, 1, point, trip, stop[0], stop[1],
        t, t, d, d, boards, 0, load, wheelchair, in_between,
    )


def scheduled(work_item, day, trip, start, minutes, route=ROUTE_KEY):
    s = at(day, start)
    return (
        work_item, date_key(day), route, INBOUND_PATTERN, 7, REVENUE_TYPE, trip, s,
        s + dt.timedelta(minutes=minutes),
    )


def completed(key, work_item, day, start, minutes, odometer=(0.0, 10.0), route=ROUTE_KEY):
    s = at(day, start)
    return (
        key, work_item, route, INBOUND_PATTERN, s, s + dt.timedelta(minutes=minutes),
        miles(odometer[0]), miles(odometer[1]),
    )
