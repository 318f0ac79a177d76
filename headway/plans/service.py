"""Reports on how service runs at stops: how long buses stand, and how evenly they follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.functions.arithmetic import mean, pct
from headway.functions.time import seconds_between
from headway.operators.facts import revenue_trips, trip_visits
from headway.operators.measures import exact_median
from headway.plans.apc import stop_facts
from headway.plans.jobs import job
from headway.plans.operations import trip_facts
from headway.plans.quality import stop_event_dedup
from headway.sources.tables import TransitData

DWELL_GRAIN = ["month_number", "month_name", "route_short_name", "route_name", "direction", "trip", "stop_code"]
ROUTE_GRAIN = ["month_number", "month_name", "route_short_name", "route_name"]


def dwell_time_stop(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Seconds between a bus's arrival and departure per month, route, direction, trip and stop:
    mean (truncated), exact median and longest.

    Both times count as whole seconds, and a departure before the arrival counts as negative. Passed
    points are left out. Stops carry their official name, by code, so that spellings on visits do
    not split them; a stop that the stop table lacks has none.
    """
    visits = stop_facts(data, scope).where(
        "actual_arrive is not null and actual_depart is not null and in_between <> 1"
    )
    dwell = seconds_between(F.col("actual_arrive"), F.col("actual_depart")).alias("dwell")
    rows = visits.withColumnRenamed("trip_name", "trip").select(*DWELL_GRAIN, dwell)
    stops = rows.groupBy(*DWELL_GRAIN).agg(
        mean("dwell", scope.integer_avg).alias("average_dwell_seconds"),
        exact_median("dwell").alias("median_dwell_seconds"),
        F.max("dwell").alias("maximum_dwell_seconds"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    names = data.table("stop").groupBy("stop_code").agg(F.min_by("stop_name", "stop_key").alias("stop_name"))
    measures = stops.columns[len(DWELL_GRAIN):]
    return stops.join(names, "stop_code", "left").select(*DWELL_GRAIN, "stop_name", *measures)


def headway_regularity(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Scheduled against actual gaps between one trip and the next at time points, per month and
    route: mean gaps (truncated), variation, and gaps under half the scheduled one.

    Trips follow each other by scheduled departure within a service date, route, direction and
    stop. A trip's first scheduled departure from a stop counts. The variation is the standard
    deviation of actual minus scheduled gap over the mean scheduled gap.
    """
    points = data.pattern_point.where("is_time_point and stop_code is not null")
    trips = trip_facts(data, scope).select("completed_key", "full_date", *ROUTE_GRAIN, "direction_completed")
    visits = trip_visits(data, trips).where(
        "in_between <> 1 and scheduled_depart is not null and actual_depart is not null"
    ).select("stop_event_key", "pattern_point_key", "scheduled_depart", "actual_depart")
    visits = visits.join(data.lookup("pattern_point", points.select("pattern_point_key", "stop_code")), "pattern_point_key")
    linked = visits.join(data.table("visit_trip"), "stop_event_key")
    first = F.min_by(F.struct("scheduled_depart", "actual_depart"), F.struct("scheduled_depart", "stop_event_key"))
    served = linked.groupBy("completed_key", "stop_code").agg(first.alias("at")).select("completed_key", "stop_code", "at.*")
    follow = Window.partitionBy("full_date", *ROUTE_GRAIN[2:], "direction_completed", "stop_code").orderBy(
        "scheduled_depart", "completed_key"
    )
    gaps = served.join(trips, "completed_key").select(
        *ROUTE_GRAIN,
        *[
            seconds_between(F.lag(f"{kind}_depart").over(follow), F.col(f"{kind}_depart")).alias(kind)
            for kind in ("scheduled", "actual")
        ],
    )
    routes = gaps.groupBy(*ROUTE_GRAIN).agg(
        F.count("scheduled").alias("gap_count"),
        mean("scheduled", scope.integer_avg).alias("average_scheduled_gap_seconds"),
        mean("actual", scope.integer_avg).alias("average_actual_gap_seconds"),
        F.try_divide(F.stddev_pop(F.col("actual") - F.col("scheduled")), F.avg("scheduled")).alias("headway_variation"),
        F.count_if(F.col("actual") * 2 < F.col("scheduled")).alias("bunched_gaps"),
    )
    return routes.withColumn("pct_bunched", pct(F.col("bunched_gaps"), F.col("gap_count")))


def segment_runtimes(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Actual against scheduled seconds from departure at a time point to arrival at the pattern's
    next one, per month, service day type, route and direction: exact medians, and the 85th
    percentile that schedules are set by.

    Each visit to the first point is paired with each of the same trip to the second; pairs that
    lack one of the four times are left out, as are repeated recordings.
    """
    grain = [*ROUTE_GRAIN[:2], "service_day_category", *ROUTE_GRAIN[2:], "direction", "from_stop_code", "to_stop_code"]
    following = Window.partitionBy("pattern_key").orderBy("point_sequence", "pattern_point_key")
    points = data.pattern_point.where("is_time_point")
    segments = points.select(
        "pattern_point_key",
        F.col("stop_code").alias("from_stop_code"),
        F.lead("pattern_point_key").over(following).alias("to_point"),
        F.lead("stop_code").over(following).alias("to_stop_code"),
    ).where("to_point is not null")
    times = ["scheduled_arrive", "actual_arrive", "scheduled_depart", "actual_depart"]
    timed = data.lookup("pattern_point", points.select("pattern_point_key"))
    visits = stop_event_dedup(data).where("in_between <> 1").select("stop_event_key", "pattern_point_key", *times)
    visits = visits.join(timed, "pattern_point_key").join(data.table("visit_trip"), "stop_event_key")
    left = visits.where("scheduled_depart is not null and actual_depart is not null")
    left = left.join(data.lookup("pattern_point", segments), "pattern_point_key").select(
        "completed_key", "to_point", "from_stop_code", "to_stop_code", "scheduled_depart", "actual_depart"
    )
    reached = visits.where("scheduled_arrive is not null and actual_arrive is not null").select(
        "completed_key", F.col("pattern_point_key").alias("to_point"), "scheduled_arrive", "actual_arrive"
    )
    trips = revenue_trips(data, scope).withColumnRenamed("direction_completed", "direction")
    runs = left.join(reached, ["completed_key", "to_point"]).join(trips.select("completed_key", *grain[:-2]), "completed_key")
    rows = runs.select(
        *grain,
        *[seconds_between(F.col(f"{k}_depart"), F.col(f"{k}_arrive")).alias(k) for k in ("scheduled", "actual")],
    )
    return rows.groupBy(*grain).agg(
        exact_median("scheduled").alias("median_scheduled_seconds"),
        exact_median("actual").alias("median_actual_seconds"),
        F.percentile("actual", F.lit(0.85)).alias("p85_actual_seconds"),
        F.count(F.lit(1)).alias("observation_count"),
    )


dwell_time_stop_job = job(dwell_time_stop)
headway_regularity_job = job(headway_regularity)
segment_runtimes_job = job(segment_runtimes)
