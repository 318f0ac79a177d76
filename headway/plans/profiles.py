"""Route profiles: fares, passenger load and punctuality side by side, by month and by season.

Monthly profiles pair a visit-side aggregate (median load, arrival bands) with a fare-side
aggregate (passenger fare totals) per month, service day type, route, direction and trip. Seasonal
profiles add fares per observed service day: fares summed per service date, then divided by the
number of distinct dates the trip was seen running in the season.

Both sides are aggregated before they meet, so the pairing join shuffles group rows, not facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, MULTI_YEAR_SCOPE, SEASONAL_SCOPE, Scope
from headway.functions.arithmetic import pct, ratio_tenths
from headway.functions.time import seconds_between
from headway.operators.facts import labelled_fares, labelled_visits, passenger_fares
from headway.operators.measures import align_left, band_counts, exact_median, with_shares
from headway.plans.jobs import job, stored_job
from headway.sources.tables import TransitData

MONTH_GRAIN = [
    "month_number", "month_name", "service_day_category", "route_short_name", "route_name",
    "direction", "trip",
]
SEASON_GRAIN = [
    "season_year", "season_number", "season", "service_day_category", "route_short_name",
    "route_name", "direction", "trip",
]

MONTHLY_MEASURES = [
    "total_fare_counts", "median_passenger_load", "on_time_arrivals", "pct_on_time",
    "early_arrivals", "pct_early", "late_arrivals", "pct_late",
]


def _unpaired_labels(grain: list[str]) -> list[str]:
    """Pairing keys: the grain without the name labels (month and route names)."""
    return [k for k in grain if k not in ("month_name", "route_name")]


def _real_stop() -> Column:
    return F.col("in_between").isNotNull() & (F.col("in_between") != 1)


def profile_visits(data: TransitData, scope: Scope) -> DataFrame:
    """Labelled visits fit for a profile: a passenger load and both arrival times present, and a
    real stop; with signed arrival and departure deviations in whole seconds."""
    visits = labelled_visits(data, scope)
    return (
        visits.where(
            F.col("passenger_load").isNotNull()
            & F.col("actual_arrive").isNotNull()
            & F.col("scheduled_arrive").isNotNull()
            & _real_stop()
        )
        .withColumnRenamed("trip_name", "trip")
        .withColumn(
            "arrive_delta_seconds",
            seconds_between(F.col("scheduled_arrive"), F.col("actual_arrive")),
        )
        .withColumn(
            "depart_delta_seconds",
            seconds_between(F.col("scheduled_depart"), F.col("actual_depart")),
        )
    )


def profile_fares(data: TransitData, scope: Scope, grain: list[str]) -> DataFrame:
    """Passenger fare totals (``fares``) per ``grain``."""
    rows = passenger_fares(labelled_fares(data, scope), scope).withColumnRenamed("trip_name", "trip")
    return rows.groupBy(*grain).agg(F.sum("fare_count").alias("fares"))


def _monthly(data: TransitData, scope: Scope, grain: list[str]) -> DataFrame:
    visits = profile_visits(data, scope).groupBy(*grain).agg(
        exact_median("passenger_load").alias("median_passenger_load"),
        *band_counts(scope, "arrive_delta_seconds", "early_arrivals", "on_time_arrivals", "late_arrivals"),
        F.count(F.lit(1)).alias("arrival_events"),
    )
    shared = with_shares(
        visits,
        "arrival_events",
        [("pct_early", "early_arrivals"), ("pct_on_time", "on_time_arrivals"),
         ("pct_late", "late_arrivals")],
    )
    paired = align_left(shared, profile_fares(data, scope, grain), _unpaired_labels(grain), ["fares"])
    return paired.select(
        *grain,
        F.coalesce(F.col("fares"), F.lit(0)).cast("long").alias("total_fare_counts"),
        *MONTHLY_MEASURES[1:],
    )


def route_profile_monthly(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per month, service day type, route, direction and trip: passenger fares (0 when none),
    exact median load, and arrival bands with exactly rounded shares. Groups with fares but no
    qualifying visit are not reported."""
    return _monthly(data, scope, MONTH_GRAIN)


def route_profile_monthly_by_year(data: TransitData, scope: Scope = MULTI_YEAR_SCOPE) -> DataFrame:
    """route_profile_monthly over a multi-year window, with the calendar year in the grain and in
    the pairing of visits with fares."""
    return _monthly(data, scope, ["year", *MONTH_GRAIN])


def daily_fares(data: TransitData, scope: Scope = SEASONAL_SCOPE) -> DataFrame:
    """Passenger fare totals per season, service date, service day type, route, direction and
    trip. Repeated fare rows count each time."""
    rows = (
        passenger_fares(labelled_fares(data, scope), scope)
        .withColumnRenamed("trip_name", "trip")
        .withColumnRenamed("full_date", "service_date")
    )
    grain = SEASON_GRAIN[:3] + ["service_date"] + SEASON_GRAIN[3:]
    return rows.groupBy(*grain).agg(F.sum("fare_count").alias("daily_fare_counts"))


def _observed_visits(data: TransitData, scope: Scope) -> DataFrame:
    visits = labelled_visits(data, scope)
    return visits.where(F.col("trip_name").isNotNull() & _real_stop()).withColumnRenamed(
        "trip_name", "trip"
    )


def observed_service_days(data: TransitData, scope: Scope = SEASONAL_SCOPE) -> DataFrame:
    """Distinct dates each trip was seen running (a real stop with a trip name), per season,
    service day type, route and direction.

    Spark rewrites the distinct count as an aggregate by (group, date) followed by a count, both
    with map-side combining, so a busy trip reduces to one row per date before any shuffle.
    """
    return _observed_visits(data, scope).groupBy(*SEASON_GRAIN).agg(
        F.count_distinct("full_date").alias("observed_service_days")
    )


def observed_service_days_approx(
    data: TransitData, scope: Scope = SEASONAL_SCOPE, lg_entries: int = 12
) -> DataFrame:
    """observed_service_days from mergeable theta sketches of the service dates.

    A theta sketch holds every distinct value until it has ``2**lg_entries`` of them, so counts up
    to 4096 days are exact; beyond that its relative standard error is about ``2**(-lg_entries/2)``
    (1.6%). Sketches combine map-side and merge after the shuffle, so the state per group is
    bounded whatever the history length.
    """
    day_number = F.datediff(F.col("full_date"), F.lit("1970-01-01")).cast("long")
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(day_number, lg_entries))
    return _observed_visits(data, scope).groupBy(*SEASON_GRAIN).agg(
        F.greatest(F.round(estimate).cast("long"), F.lit(1).cast("long")).alias(
            "observed_service_days"
        )
    )


def average_daily_boardings(data: TransitData, scope: Scope = SEASONAL_SCOPE) -> DataFrame:
    """Seasonal passenger fares, fare days and fares per observed service day per route,
    direction and trip.

    Each daily total pairs with the observed day counts of its season, service day type, route
    short name, direction and trip (route names are not compared, so two names under one short
    name pair twice); a daily total with no observed days stays once. The mean divides by the
    largest paired day count, exactly rounded to one decimal, and is null without one.
    """
    daily = daily_fares(data, scope)
    days = observed_service_days(data, scope)
    paired = align_left(
        daily, days, [k for k in SEASON_GRAIN if k != "route_name"], ["observed_service_days"]
    )
    return paired.groupBy(*SEASON_GRAIN).agg(
        ratio_tenths(F.sum("daily_fare_counts"), F.max("observed_service_days")).alias(
            "average_daily_boardings"
        ),
        F.sum("daily_fare_counts").cast("long").alias("total_fare_counts"),
        F.count(F.lit(1)).alias("fare_service_days"),
    ).select(*SEASON_GRAIN, "total_fare_counts", "fare_service_days", "average_daily_boardings")


SEASONAL_BAND_SHARES = [
    ("pct_arrival_on_time", "on_time_arrivals", "total_arrival_events"),
    ("pct_arrival_early", "early_arrivals", "total_arrival_events"),
    ("pct_arrival_late", "late_arrivals", "total_arrival_events"),
    ("pct_departure_on_time", "on_time_departures", "total_departure_events"),
    ("pct_departure_early", "early_departures", "total_departure_events"),
    ("pct_departure_late", "late_departures", "total_departure_events"),
]

SEASONAL_COLUMNS = [
    "average_daily_boardings", "total_fare_counts", "fare_service_days", "median_passenger_load",
    "on_time_arrivals", "pct_arrival_on_time", "early_arrivals", "pct_arrival_early",
    "late_arrivals", "pct_arrival_late", "total_arrival_events", "on_time_departures",
    "pct_departure_on_time", "early_departures", "pct_departure_early", "late_departures",
    "pct_departure_late", "total_departure_events",
]


def route_profile_seasonal(data: TransitData, scope: Scope = SEASONAL_SCOPE) -> DataFrame:
    """Per season, service day type, route, direction and trip: fares per observed day, fare
    totals and fare days (0 when none), exact median load, and arrival and departure bands.

    Arrival bands count every qualifying visit; departure bands only visits with both departure
    times, each share over its own total (null when that total is 0).
    """
    visits = profile_visits(data, scope).groupBy(*SEASON_GRAIN).agg(
        exact_median("passenger_load").alias("median_passenger_load"),
        *band_counts(scope, "arrive_delta_seconds", "early_arrivals", "on_time_arrivals", "late_arrivals"),
        F.count(F.lit(1)).alias("total_arrival_events"),
        *band_counts(
            scope, "depart_delta_seconds", "early_departures", "on_time_departures", "late_departures"
        ),
        F.count("depart_delta_seconds").alias("total_departure_events"),
    )
    shared = visits.select(
        "*", *[pct(F.col(c), F.col(t)).alias(name) for name, c, t in SEASONAL_BAND_SHARES]
    )
    fares = average_daily_boardings(data, scope)
    paired = align_left(
        shared,
        fares,
        [k for k in SEASON_GRAIN if k != "route_name"],
        ["average_daily_boardings", "total_fare_counts", "fare_service_days"],
    )
    return paired.select(
        *SEASON_GRAIN,
        F.coalesce(F.col("average_daily_boardings"), F.lit(0.0)).alias("average_daily_boardings"),
        F.coalesce(F.col("total_fare_counts"), F.lit(0).cast("long")).alias("total_fare_counts"),
        F.coalesce(F.col("fare_service_days"), F.lit(0).cast("long")).alias("fare_service_days"),
        *SEASONAL_COLUMNS[3:],
    )


route_profile_monthly_job = stored_job(route_profile_monthly)
route_profile_monthly_by_year_job = job(route_profile_monthly_by_year)
daily_fares_job = job(daily_fares)
observed_service_days_job = job(observed_service_days)
observed_service_days_approx_job = job(observed_service_days_approx)
average_daily_boardings_job = job(average_daily_boardings)
route_profile_seasonal_job = stored_job(route_profile_seasonal)
