"""Report settings: date windows, the route list, fare categories and thresholds.

These are one agency's choices. Every report takes them as arguments, with the values
below as defaults, so another agency (or another year) only passes different ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# The 24 route short names the agency reports on, compared exactly (case and blanks count).
REPORT_ROUTES: tuple[str, ...] = (
    "1", "10", "123", "123s", "170", "2", "20", "225", "240", "25", "26", "26s",
    "27", "3", "40", "41", "42", "47", "48", "50", "64", "65", "67", "68",
)

# Fare types that are not paying passengers; 11 counts bicycles. Passenger fare reports drop them.
NON_PASSENGER_FARE_TYPES: tuple[int, ...] = (9, 11, 14, 20)

# Fare type key that counts bicycles carried.
BICYCLE_FARE_TYPE: int = 11

# Fare categories of the fare mix reports: column name -> fare type keys it sums.
FARE_CATEGORIES: dict[str, tuple[int, ...]] = {
    "cbc": (7,),
    "reg": (1, 13, 23, 24, 25),
    "trl": (2, 19),
    "red": (3, 15, 16),
    "snr": (4,),
    "spe": (17,),
    "psl": (6, 8, 18),
    "ytf": (10, 12),
    "trn": (5,),
    "wsu": (21,),
    "vet": (22,),
}

# Schedule deviation bands in seconds: below EARLY is early, above LATE is late, both inclusive on time.
EARLY_LIMIT_SECONDS: int = -60
LATE_LIMIT_SECONDS: int = 300

# Running time plausibility: actual minutes must exceed this, and exceed this share of scheduled.
MIN_RUNTIME_MINUTES: int = 5
MIN_RUNTIME_RATIO: float = 0.5

# Block item type code of a revenue trip.
REVENUE_TRIP_CODE: int = 2

# Day names as the calendar spells them.
WEEKDAY_NAMES: tuple[str, ...] = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")


@dataclass(frozen=True)
class DateWindow:
    """Half-open window of service dates, ``start <= date < end``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty date window {self.start} .. {self.end}")

    def union(self, other: DateWindow) -> DateWindow:
        return DateWindow(min(self.start, other.start), max(self.end, other.end))


REPORT_YEAR = DateWindow(dt.date(2026, 1, 1), dt.date(2027, 1, 1))
SEASONAL_WINDOW = DateWindow(dt.date(2025, 12, 1), dt.date(2027, 1, 1))
MULTI_YEAR_WINDOW = DateWindow(dt.date(2023, 1, 1), dt.date(2027, 2, 1))
TREND_START = dt.date(2023, 1, 1)


@dataclass(frozen=True)
class Scope:
    """Which service dates and routes a report covers, and from which deviation in seconds a visit
    is early (below ``early``) or late (above ``late``). Means of whole numbers are truncated to whole
    numbers, unless ``integer_avg`` is false."""

    window: DateWindow = REPORT_YEAR
    routes: tuple[str, ...] = REPORT_ROUTES
    non_passenger_fare_types: tuple[int, ...] = NON_PASSENGER_FARE_TYPES
    early: int = EARLY_LIMIT_SECONDS
    late: int = LATE_LIMIT_SECONDS
    integer_avg: bool = True

    def with_window(self, window: DateWindow) -> Scope:
        return replace(self, window=window)


DEFAULT_SCOPE = Scope()
SEASONAL_SCOPE = Scope(window=SEASONAL_WINDOW)
MULTI_YEAR_SCOPE = Scope(window=MULTI_YEAR_WINDOW)
