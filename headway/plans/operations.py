"""Scheduled against operated service: running times, revenue hours and miles, and the trips
those reports leave out (quarantine lists and missed trips).

Trips are scheduled revenue work paired with each record of it as operated; date, route and
trip name come from the schedule. Minutes count minute boundaries crossed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, MIN_RUNTIME_MINUTES, MIN_RUNTIME_RATIO, Scope
from headway.functions.arithmetic import mean, pct
from headway.functions.labels import with_day_labels
from headway.functions.time import time_of_day
from headway.operators.facts import TRIP_FACTS_COLUMNS, revenue_trips, scheduled_revenue_work, within_window
from headway.operators.measures import approx_median, exact_median
from headway.plans.jobs import job, stored_job
from headway.sources.tables import TransitData

RUNTIME_KEYS = [
    "route_short_name", "route_name", "direction", "trip_name", "scheduled_trip_start_time",
    "scheduled_trip_end_time", "scheduled_runtime_min",
]
REVENUE_GRAIN = ["month_number", "month_name", "route_short_name", "route_name", "direction"]


def trip_facts(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Scheduled revenue trips of the window and routes paired with their operated records, with
    scheduled and actual minutes and odometer miles."""
    return revenue_trips(data, scope).select(*TRIP_FACTS_COLUMNS)


def _all_times() -> Column:
    return (
        F.col("scheduled_start").isNotNull()
        & F.col("scheduled_end").isNotNull()
        & F.col("actual_start").isNotNull()
        & F.col("actual_end").isNotNull()
    )


def _long_enough(min_minutes: int) -> Column:
    return F.col("actual_minutes") > min_minutes


def _near_schedule(min_ratio: float) -> Column:
    ratio = F.lit(Decimal(str(min_ratio)))
    return F.col("actual_minutes") > ratio * F.col("scheduled_minutes")


def valid_runtimes(
    trips: DataFrame, min_minutes: int = MIN_RUNTIME_MINUTES, min_ratio: float = MIN_RUNTIME_RATIO
) -> DataFrame:
    """Trips with all four times whose actual running time exceeds ``min_minutes`` and
    ``min_ratio`` of the scheduled time (compared exactly)."""
    return trips.where(_all_times() & _long_enough(min_minutes) & _near_schedule(min_ratio))


def _runtime_report(
    data: TransitData,
    scope: Scope,
    day_column: str,
    median,
    min_minutes: int,
    min_ratio: float,
) -> DataFrame:
    trips = valid_runtimes(revenue_trips(data, scope), min_minutes, min_ratio).select(
        "*",
        F.col("day_name").alias("day_of_week"),
        F.col("direction_completed").alias("direction"),
        time_of_day(F.col("scheduled_start")).alias("scheduled_trip_start_time"),
        time_of_day(F.col("scheduled_end")).alias("scheduled_trip_end_time"),
        F.col("scheduled_minutes").alias("scheduled_runtime_min"),
        (F.col("actual_minutes") - F.col("scheduled_minutes")).alias("runtime_delta_min"),
    )
    return trips.groupBy("month_number", "month_name", day_column, *RUNTIME_KEYS).agg(
        mean("actual_minutes", scope.integer_avg).alias("average_actual_runtime_min"),
        median("actual_minutes").alias("median_actual_runtime_min"),
        F.max("actual_minutes").alias("maximum_actual_runtime_min"),
        mean("runtime_delta_min", scope.integer_avg).alias("average_runtime_delta_min"),
        median("runtime_delta_min").alias("median_runtime_delta_min"),
        F.max("runtime_delta_min").alias("maximum_runtime_delta_min"),
        F.count(F.lit(1)).alias("observation_count"),
    )


def runtime_trip(
    data: TransitData,
    scope: Scope = DEFAULT_SCOPE,
    min_minutes: int = MIN_RUNTIME_MINUTES,
    min_ratio: float = MIN_RUNTIME_RATIO,
) -> DataFrame:
    """Actual against scheduled running time per month, day of week, route, operated direction,
    trip and scheduled start, end and length: truncated means, exact medians and maxima."""
    return _runtime_report(data, scope, "day_of_week", exact_median, min_minutes, min_ratio)


def runtime_service_day(
    data: TransitData,
    scope: Scope = DEFAULT_SCOPE,
    min_minutes: int = MIN_RUNTIME_MINUTES,
    min_ratio: float = MIN_RUNTIME_RATIO,
) -> DataFrame:
    """runtime_trip by service day type (weekday, Saturday, Sunday) instead of day name."""
    return _runtime_report(
        data, scope, "service_day_category", exact_median, min_minutes, min_ratio
    )


def runtime_trip_approx(
    data: TransitData,
    scope: Scope = DEFAULT_SCOPE,
    accuracy: int = 10_000,
    min_minutes: int = MIN_RUNTIME_MINUTES,
    min_ratio: float = MIN_RUNTIME_RATIO,
) -> DataFrame:
    """runtime_trip with medians from fixed-size quantile sketches, for long histories."""
    return _runtime_report(
        data, scope, "day_of_week", lambda c: approx_median(c, accuracy), min_minutes, min_ratio
    )


def runtime_rejects(
    data: TransitData,
    scope: Scope = DEFAULT_SCOPE,
    min_minutes: int = MIN_RUNTIME_MINUTES,
    min_ratio: float = MIN_RUNTIME_RATIO,
) -> DataFrame:
    """Quarantine list: each revenue trip the running time report leaves out, with the first
    rule it fails. Together with the report's input these rows cover every paired trip."""
    reason = (
        F.when(~_all_times(), F.lit("missing scheduled or actual time"))
        .when(~_long_enough(min_minutes), F.lit(f"actual runtime not over {min_minutes} minutes"))
        .when(~_near_schedule(min_ratio), F.lit(f"actual runtime not over {min_ratio} of scheduled"))
    )
    return (
        revenue_trips(data, scope)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "completed_key", "work_item_key", "full_date", "route_short_name", "trip_name",
            "scheduled_minutes", "actual_minutes", "reason",
        )
    )


def revenue_hours(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Hours in revenue service and trip counts per month, route and operated direction, from
    operated start and end times; negative and very short trips are kept."""
    trips = revenue_trips(data, scope).where(
        F.col("actual_start").isNotNull() & F.col("actual_end").isNotNull()
    )
    return (
        trips.withColumnRenamed("direction_completed", "direction")
        .groupBy(*REVENUE_GRAIN)
        .agg(
            (F.sum("actual_minutes").cast("double") / 60.0).alias("revenue_hours"),
            F.count(F.lit(1)).alias("trip_count"),
        )
    )


def _odometer_advanced() -> Column:
    return F.col("odometer_end") > F.col("odometer_start")


def revenue_miles(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Odometer miles and trip counts per month, route and scheduled direction, over trips whose
    odometer advanced. Miles are summed as decimals and converted to double last."""
    trips = revenue_trips(data, scope).where(_odometer_advanced())
    return (
        trips.withColumnRenamed("direction_scheduled", "direction")
        .groupBy(*REVENUE_GRAIN)
        .agg(
            F.sum("odometer_miles").cast("double").alias("revenue_miles"),
            F.count(F.lit(1)).alias("trip_count"),
        )
    )


def mileage_rejects(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Quarantine list: revenue trips left out of revenue miles because a reading is missing or
    the odometer did not advance."""
    start, end = F.col("odometer_start"), F.col("odometer_end")
    reason = (
        F.when(start.isNull() | end.isNull(), F.lit("missing odometer reading"))
        .when(end == start, F.lit("odometer did not advance"))
        .when(end < start, F.lit("odometer went backwards"))
    )
    return (
        revenue_trips(data, scope)
        .where(~F.coalesce(_odometer_advanced(), F.lit(False)))
        .select(
            "completed_key", "work_item_key", "full_date", "route_short_name", "odometer_start",
            "odometer_end", reason.alias("reason"),
        )
    )


def distinct_top(df: DataFrame, columns: list[str], n: int = 20) -> DataFrame:
    """Distinct rows of ``columns``, ordered ascending by all of them (nulls last), first ``n``."""
    return (
        df.select(*columns)
        .distinct()
        .orderBy(*[F.col(c).asc_nulls_last() for c in columns])
        .limit(n)
    )


def revenue_hours_preview(data: TransitData, scope: Scope = DEFAULT_SCOPE, n: int = 20) -> DataFrame:
    """The short distinct preview of revenue hours by month name, route and direction."""
    return distinct_top(
        revenue_hours(data, scope),
        ["month_name", "route_short_name", "direction", "revenue_hours"],
        n,
    )


def revenue_miles_preview(data: TransitData, scope: Scope = DEFAULT_SCOPE, n: int = 20) -> DataFrame:
    """The short distinct preview of revenue miles and trips by month name, route and direction."""
    return distinct_top(
        revenue_miles(data, scope),
        ["month_name", "route_short_name", "direction", "revenue_miles", "trip_count"],
        n,
    )


def peak_vehicles(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Most buses out at one moment, and the earliest such moment, per service date: as planned and as operated.

    A bus is a vehicle block on a date, out from its first start to its last end, waits included and of any route and
    kind of work. It is no longer out at its last moment. Work that lacks a time, or does not end after it starts, is
    left out.
    """
    work = within_window(data, scope, data.scheduled_work, "scheduled_date_key").select("work_item_key", "block_key", "full_date", "scheduled_start", "scheduled_end")
    operated = data.completed_work.select("work_item_key", "actual_start", "actual_end").join(work, "work_item_key")
    peaks = work.select("full_date").distinct()
    for kind, rows, start, end in (("planned", work, "scheduled_start", "scheduled_end"), ("operated", operated, "actual_start", "actual_end")):
        out = rows.where(F.col(end) > F.col(start)).groupBy("full_date", "block_key").agg(F.min(start).alias("start"), F.max(end).alias("end"))
        moves = out.select("full_date", F.expr("inline(array(struct(start as time, 1 as change), struct(end as time, -1 as change)))"))
        moves = moves.groupBy("full_date", "time").agg(F.sum("change").alias("change"))
        buses = F.sum("change").over(Window.partitionBy("full_date").orderBy("time"))
        found = moves.withColumn("buses", buses).groupBy("full_date").agg(
            F.max("buses").alias(f"{kind}_peak"), F.min_by("time", F.struct(-F.col("buses"), "time")).alias(f"{kind}_peak_time")
        )
        peaks = peaks.join(found, "full_date", "left").na.fill(0, [f"{kind}_peak"])
    return peaks


def missed_trips(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Scheduled revenue trips and those with no operated record, per service date and route.

    Operated work item keys are reduced to distinct keys (map-side first) before the join, so a
    work item recorded many times cannot multiply its scheduled trip.
    """
    operated = (
        data.completed_work.where(F.col("work_item_key").isNotNull())
        .groupBy("work_item_key")
        .agg(F.lit(True).alias("operated"))
    )
    scheduled = scheduled_revenue_work(data, scope).join(operated, "work_item_key", "left")
    counts = scheduled.groupBy("full_date", "route_short_name", "route_name").agg(
        F.count(F.lit(1)).alias("scheduled_trips"),
        F.count_if(F.col("operated").isNull()).alias("missed_trips"),
    )
    return counts.withColumn("pct_missed", pct(F.col("missed_trips"), F.col("scheduled_trips")))


def service_day_calendar(data: TransitData) -> DataFrame:
    """Each calendar day with the service day type and season labels reports group by."""
    return with_day_labels(data.calendar).select(
        "date_key", "full_date", "day_name", "service_day_category", "season_year",
        "season_number", "season",
    )


trip_facts_job = stored_job(trip_facts, by=("full_date",))
runtime_trip_job = stored_job(runtime_trip)
runtime_service_day_job = job(runtime_service_day)
runtime_trip_approx_job = job(runtime_trip_approx)
runtime_rejects_job = stored_job(runtime_rejects)
revenue_hours_job = stored_job(revenue_hours)
revenue_miles_job = stored_job(revenue_miles)
mileage_rejects_job = stored_job(mileage_rejects)
revenue_hours_preview_job = job(revenue_hours_preview)
revenue_miles_preview_job = job(revenue_miles_preview)
peak_vehicles_job = job(peak_vehicles)
missed_trips_job = job(missed_trips)
service_day_calendar_job = job(service_day_calendar)
