"""On-time performance: schedule deviation of arrivals and departures.

Deviation is actual minus scheduled, in whole-second boundaries, so positive is late. Inputs are
visits with all four times recorded that are real stops (``in_between`` not 1). These reports use
the visit's own copied route short name and direction key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, MULTI_YEAR_SCOPE, Scope
from headway.functions.arithmetic import mean
from headway.functions.time import time_of_day
from headway.operators.facts import DELTA_COLUMNS, punctuality_rows, visit_deltas
from headway.operators.measures import band_counts, with_shares
from headway.plans.jobs import job, stored_job
from headway.sources.tables import TransitData

OTP_TRIP_GRAIN = ["month_number", "month_name", "day_of_week", "route_short_name", "direction", "trip"]
SERVICE_DAY_GRAIN = [
    "month_number", "month_name", "service_day_category", "route_short_name", "direction", "trip",
]

BAND_COLUMNS = [
    "early_arrivals", "pct_early_arrival", "on_time_arrivals", "pct_on_time_arrival",
    "late_arrivals", "pct_late_arrival", "early_departures", "pct_early_departure",
    "on_time_departures", "pct_on_time_departure", "late_departures", "pct_late_departure",
    "total_stop_events",
]


def stop_event_deltas(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per stop visit: signed arrival and departure deviation in seconds and its band."""
    return visit_deltas(data, scope).select(*DELTA_COLUMNS)


def _deviation_measures(scope: Scope) -> list:
    return [
        mean("arrive_delta_seconds", scope.integer_avg).alias("average_arrive_delta_seconds"),
        F.max("arrive_delta_seconds").alias("maximum_arrive_delta_seconds"),
        mean("depart_delta_seconds", scope.integer_avg).alias("average_depart_delta_seconds"),
        F.max("depart_delta_seconds").alias("maximum_depart_delta_seconds"),
        F.count(F.lit(1)).alias("observation_count"),
    ]


def otp_trip(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Mean (truncated) and worst signed deviation per month, day of week, route, direction and
    trip. The worst is the largest signed value, not the largest absolute one."""
    rows = punctuality_rows(data, scope).withColumnRenamed("day_name", "day_of_week")
    return rows.groupBy(*OTP_TRIP_GRAIN).agg(*_deviation_measures(scope))


def otp_stop(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """As otp_trip per stop, scheduled time of day and time-point flag (a key, not a filter).
    Visits whose pattern point is unknown drop."""
    points = data.lookup(
        "pattern_point", data.pattern_point.select("pattern_point_key", "is_time_point")
    )
    rows = (
        punctuality_rows(data, scope)
        .join(points, "pattern_point_key")
        .withColumnRenamed("day_name", "day_of_week")
        .withColumn("scheduled_arrive_time", time_of_day(F.col("scheduled_arrive")))
        .withColumn("scheduled_depart_time", time_of_day(F.col("scheduled_depart")))
    )
    grain = OTP_TRIP_GRAIN + [
        "stop_code", "stop_name", "is_time_point", "scheduled_arrive_time", "scheduled_depart_time",
    ]
    return rows.groupBy(*grain).agg(*_deviation_measures(scope))


def _band_report(rows: DataFrame, scope: Scope, grain: list[str]) -> DataFrame:
    counts = rows.groupBy(*grain).agg(
        *band_counts(scope, "arrive_delta_seconds", "early_arrivals", "on_time_arrivals", "late_arrivals"),
        *band_counts(
            scope, "depart_delta_seconds", "early_departures", "on_time_departures", "late_departures"
        ),
        F.count(F.lit(1)).alias("total_stop_events"),
    )
    shares = with_shares(
        counts,
        "total_stop_events",
        [
            ("pct_early_arrival", "early_arrivals"),
            ("pct_on_time_arrival", "on_time_arrivals"),
            ("pct_late_arrival", "late_arrivals"),
            ("pct_early_departure", "early_departures"),
            ("pct_on_time_departure", "on_time_departures"),
            ("pct_late_departure", "late_departures"),
        ],
    )
    return shares.select(*grain, *BAND_COLUMNS)


def otp_service_day(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Early, on-time and late counts and shares per month, service day type, route, direction
    and trip. Shares are over all the group's visits, exactly rounded to one decimal."""
    return _band_report(punctuality_rows(data, scope), scope, SERVICE_DAY_GRAIN)


def otp_route(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """otp_service_day without the trip; shares recomputed from the summed counts."""
    return _band_report(punctuality_rows(data, scope), scope, SERVICE_DAY_GRAIN[:-1])


def otp_service_day_by_year(data: TransitData, scope: Scope = MULTI_YEAR_SCOPE) -> DataFrame:
    """otp_service_day over a multi-year window, with the calendar year in the grain."""
    return _band_report(punctuality_rows(data, scope), scope, ["year", *SERVICE_DAY_GRAIN])


stop_event_deltas_job = job(stop_event_deltas)
otp_trip_job = stored_job(otp_trip)
otp_stop_job = stored_job(otp_stop)
otp_service_day_job = stored_job(otp_service_day)
otp_route_job = job(otp_route)
otp_service_day_by_year_job = job(otp_service_day_by_year)
