"""Calendar and punctuality labels that reports group by.

Labels are computed on the calendar (one row per day) before it is joined to facts, so each
expression runs once per day rather than once per stop visit or fare row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import EARLY_LIMIT_SECONDS, LATE_LIMIT_SECONDS, WEEKDAY_NAMES


def service_day_category(day_name: Column) -> Column:
    """'Weekday' for Monday to Friday, 'Saturday', 'Sunday'; null for any other name.
    Names are compared exactly, so holidays are not recognised."""
    return (
        F.when(day_name.isin(*WEEKDAY_NAMES), F.lit("Weekday"))
        .when(day_name == "Saturday", F.lit("Saturday"))
        .when(day_name == "Sunday", F.lit("Sunday"))
    )


def season_number(month: Column) -> Column:
    """1 Winter (December to February), 2 Spring, 3 Summer, 4 Fall."""
    return (
        F.when(month.isin(12, 1, 2), F.lit(1))
        .when(month.isin(3, 4, 5), F.lit(2))
        .when(month.isin(6, 7, 8), F.lit(3))
        .when(month.isin(9, 10, 11), F.lit(4))
    )


def season_name(month: Column) -> Column:
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .when(month.isin(9, 10, 11), F.lit("Fall"))
    )


def season_year(year: Column, month: Column) -> Column:
    """The year a season is named for: December belongs to the next year's winter."""
    return year + F.when(month == 12, F.lit(1)).otherwise(F.lit(0))


def with_day_labels(calendar: DataFrame) -> DataFrame:
    """Calendar rows plus service_day_category, season_year, season_number and season."""
    return calendar.select(
        "*",
        service_day_category(F.col("day_name")).alias("service_day_category"),
        season_year(F.col("year"), F.col("month_number")).alias("season_year"),
        season_number(F.col("month_number")).alias("season_number"),
        season_name(F.col("month_number")).alias("season"),
    )


def is_early(delta_seconds: Column, early: int = EARLY_LIMIT_SECONDS) -> Column:
    return delta_seconds < early


def is_on_time(
    delta_seconds: Column, early: int = EARLY_LIMIT_SECONDS, late: int = LATE_LIMIT_SECONDS
) -> Column:
    return delta_seconds.between(early, late)


def is_late(delta_seconds: Column, late: int = LATE_LIMIT_SECONDS) -> Column:
    return delta_seconds > late


def otp_band(
    delta_seconds: Column, early: int = EARLY_LIMIT_SECONDS, late: int = LATE_LIMIT_SECONDS
) -> Column:
    """'early', 'on time' or 'late'; null when the deviation is null."""
    return (
        F.when(is_early(delta_seconds, early), F.lit("early"))
        .when(is_late(delta_seconds, late), F.lit("late"))
        .when(is_on_time(delta_seconds, early, late), F.lit("on time"))
    )
