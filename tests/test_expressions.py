"""Hand-worked cases for the column expressions whose meaning is easy to get subtly wrong:
clock-boundary arithmetic, truncated integer means, exactly rounded shares, medians, punctuality
bands and seasons. Expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.arithmetic import int_avg, pct, ratio_tenths
from headway.functions.labels import otp_band, season_name, season_number, season_year
from headway.functions.time import minutes_between, seconds_between, time_of_day
from headway.operators.measures import exact_median

NTZ = T.StructType([T.StructField("a", T.TimestampNTZType()), T.StructField("b", T.TimestampNTZType())])


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize(
    "start, end, minutes, seconds",
    [
        ("2026-05-01 08:00:59", "2026-05-01 08:01:00", 1, 1),
        ("2026-05-01 08:01:00", "2026-05-01 08:00:59", -1, -1),
        ("2026-05-01 08:00:00.900", "2026-05-01 08:00:01.100", 0, 1),
        ("2026-05-01 23:59:30", "2026-05-02 00:00:10", 1, 40),
        # A daylight-saving change inside the interval does not shift wall-clock arithmetic.
        ("2026-03-08 01:50:00", "2026-03-08 02:30:00", 40, 2400),
    ],
)
@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_boundaries_crossed(spark, start, end, minutes, seconds, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(_ts(start), _ts(end))], NTZ)
        row = df.select(
            minutes_between(F.col("a"), F.col("b")).alias("m"),
            seconds_between(F.col("a"), F.col("b")).alias("s"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["m"], row["s"]) == (minutes, seconds)


def test_time_of_day_drops_fractions(spark):
    df = spark.createDataFrame([(_ts("2026-05-01 07:05:09.750"), None)], NTZ)
    assert df.select(time_of_day(F.col("a"))).first()[0] == "07:05:09"
    assert df.select(time_of_day(F.col("b"))).first()[0] is None


@pytest.mark.parametrize("values, expected", [([3, 4], 3), ([-3, -4], -3), ([None], None)])
def test_integer_mean_truncates_toward_zero(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    assert df.agg(int_avg("v")).first()[0] == expected


@pytest.mark.parametrize(
    "count, total, expected", [(1, 16, 6.3), (23, 80, 28.8), (1, 0, None), (-1, 16, -6.3)]
)
def test_shares_round_halves_away_from_zero(spark, count, total, expected):
    df = spark.createDataFrame([(count, total)], "c long, t long")
    assert df.select(pct(F.col("c"), F.col("t"))).first()[0] == expected


def test_ratio_tenths(spark):
    df = spark.createDataFrame([(15, 4), (7, 2), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(ratio_tenths(F.col("n"), F.col("d"))).collect()]
    assert got == [3.8, 3.5, 0.0]


@pytest.mark.parametrize("values, expected", [([1, 2, 4, 9, None], 3.0), ([1, 2], 1.5)])
def test_median_ignores_nulls_and_averages_the_middle_pair(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    assert df.agg(exact_median("v")).first()[0] == expected


def test_bands(spark):
    df = spark.createDataFrame([(d,) for d in (-61, -60, 0, 300, 301, None)], "d long")
    bands = [r[0] for r in df.select(otp_band(F.col("d"))).collect()]
    assert bands == ["early", "on time", "on time", "on time", "late", None]


@pytest.mark.parametrize(
    "day, name, number, year",
    [
        ("2025-12-01", "Winter", 1, 2026),
        ("2026-02-28", "Winter", 1, 2026),
        ("2026-03-01", "Spring", 2, 2026),
        ("2026-12-01", "Winter", 1, 2027),
    ],
)
def test_seasons(spark, day, name, number, year):
    d = dt.date.fromisoformat(day)
    df = spark.createDataFrame([(d.year, d.month)], "y int, m int")
    row = df.select(
        season_name(F.col("m")).alias("name"),
        season_number(F.col("m")).alias("number"),
        season_year(F.col("y"), F.col("m")).alias("year"),
    ).first()
    assert (row["name"], row["number"], row["year"]) == (name, number, year)
