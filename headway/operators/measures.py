"""Aggregate measures shared by several reports.

All are built-in aggregate expressions, so Spark computes them with a partial aggregate before the
shuffle and a final one after it: a route or stop holding a third of all rows is combined on the
map side and never lands in one task as raw rows. Exact medians keep a count per distinct value in
each group, which stays small for passenger loads and minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import FARE_CATEGORIES, Scope
from headway.functions.arithmetic import mean, pct
from headway.functions.labels import is_early, is_late, is_on_time


def exact_median(col: str) -> Column:
    """Exact median, the mean of the two middle values for an even count; nulls ignored."""
    return F.median(F.col(col)).cast("double")


def approx_median(col: str, accuracy: int = 10_000) -> Column:
    """Median from a fixed-size quantile sketch: rank error at most ``1 / accuracy`` of the group,
    and exact for groups smaller than the sketch. Returns a value present in the group."""
    return F.percentile_approx(F.col(col), F.lit(0.5), F.lit(accuracy)).cast("double")


def load_profile(scope: Scope, median=exact_median) -> list[Column]:
    """Boardings, alightings and passenger load over stop visits."""
    return [
        F.sum("board_count").alias("total_boards"),
        F.max("board_count").alias("maximum_boards_at_a_stop"),
        F.sum("alight_count").alias("total_alights"),
        F.max("alight_count").alias("maximum_alights_at_a_stop"),
        mean("passenger_load", scope.integer_avg).alias("average_passenger_load"),
        median("passenger_load").alias("median_passenger_load"),
        F.max("passenger_load").alias("maximum_passenger_load"),
        F.count(F.lit(1)).alias("observation_count"),
    ]


def band_counts(scope: Scope, delta: str, early: str, on_time: str, late: str) -> list[Column]:
    """Counts of rows whose deviation ``delta`` is early, on time and late by the limits of
    ``scope``; nulls count nowhere."""
    d = F.col(delta)
    return [
        F.count_if(is_early(d, scope.early)).alias(early),
        F.count_if(is_on_time(d, scope.early, scope.late)).alias(on_time),
        F.count_if(is_late(d, scope.late)).alias(late),
    ]


def with_shares(df: DataFrame, total: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Add ``pct`` columns (share name, count column) over ``total``, null when it is zero."""
    return df.select("*", *[pct(F.col(count), F.col(total)).alias(name) for name, count in pairs])


def fare_pivot(categories: dict[str, tuple[int, ...]] = FARE_CATEGORIES) -> list[Column]:
    """One zero-filled column per fare category, then ``total`` over every row of the group
    (fare types without a category add to the total only)."""
    key = F.col("fare_type_key")
    count = F.col("fare_count").cast("long")
    cols = [
        F.sum(F.when(key.isin(*keys), count).otherwise(F.lit(0))).alias(name)
        for name, keys in categories.items()
    ]
    return cols + [F.sum(count).alias("total")]


def align_left(
    left: DataFrame, right: DataFrame, pair_on: list[str], right_measures: list[str]
) -> DataFrame:
    """Left-join an aggregate of one fact to an aggregate of another at the same grain.

    Rows pair by plain equality on ``pair_on`` (a null key never pairs); labels come from the left,
    and a left row pairs with every matching right row. Right measures of unpaired rows are null.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in pair_on], *right_measures)
    cond = [left[k] == r[f"_r_{k}"] for k in pair_on]
    joined = left.join(r, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in pair_on])
