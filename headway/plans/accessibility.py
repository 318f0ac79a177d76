"""Bicycle and wheelchair use: bicycle fares (fare type 11) and wheelchair lift or ramp cycles.

The fare-based reports read every fare row of the window and count a visit's lift cycles once per
fare row it carries, so visits without fare rows are not seen. The per-visit report starts from
the visits instead: each visit's cycles count once and its bicycle fares are summed beside it.
Only groups with some use (a total above zero) are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import BICYCLE_FARE_TYPE, DEFAULT_SCOPE, Scope
from headway.operators.facts import labelled_fares, labelled_visits
from headway.plans.apc import ROUTE_GRAIN, STOP_GRAIN, TRIP_GRAIN
from headway.plans.jobs import job, stored_job
from headway.sources.tables import TransitData

STOP_MONTH_GRAIN = ["month_number", "month_name", "stop_code", "stop_name"]
USE_COLUMNS = ["bike_count", "wheelchair_count", "total_bike_and_wheelchair_count"]


def _with_total(groups: DataFrame, grain: list[str]) -> DataFrame:
    total = F.col("bike_count") + F.col("wheelchair_count")
    return (
        groups.withColumn("total_bike_and_wheelchair_count", total)
        .where(F.col("total_bike_and_wheelchair_count") > 0)
        .select(*grain, *USE_COLUMNS)
    )


def _fare_based(
    data: TransitData, scope: Scope, grain: list[str], bicycle_type: int
) -> DataFrame:
    rows = (
        labelled_fares(data, scope)
        .withColumnRenamed("day_name", "day_of_week")
        .withColumnRenamed("trip_name", "trip")
    )
    # Other fare types add 0; a bicycle row without a count adds nothing (null is skipped).
    bikes = F.when(F.col("fare_type_key") == bicycle_type, F.col("fare_count")).otherwise(F.lit(0))
    groups = rows.groupBy(*grain).agg(
        F.sum(bikes).cast("long").alias("bike_count"),
        F.sum(F.coalesce(F.col("wheelchair_cycles"), F.lit(0))).cast("long").alias("wheelchair_count"),
    )
    return _with_total(groups, grain)


def accessibility_stop(
    data: TransitData, scope: Scope = DEFAULT_SCOPE, bicycle_type: int = BICYCLE_FARE_TYPE
) -> DataFrame:
    """Bicycle fares and lift cycles per month, day, route, direction, trip and stop, over every
    fare row of the window. The bicycle sum is null when every row is a bicycle row with no count."""
    return _fare_based(data, scope, STOP_GRAIN, bicycle_type)


def accessibility_trip(
    data: TransitData, scope: Scope = DEFAULT_SCOPE, bicycle_type: int = BICYCLE_FARE_TYPE
) -> DataFrame:
    """accessibility_stop per trip; the use test applies to the trip as a whole."""
    return _fare_based(data, scope, TRIP_GRAIN, bicycle_type)


def accessibility_route(
    data: TransitData, scope: Scope = DEFAULT_SCOPE, bicycle_type: int = BICYCLE_FARE_TYPE
) -> DataFrame:
    """accessibility_stop per month, day, route and direction."""
    return _fare_based(data, scope, ROUTE_GRAIN, bicycle_type)


def accessibility_stop_month(
    data: TransitData, scope: Scope = DEFAULT_SCOPE, bicycle_type: int = BICYCLE_FARE_TYPE
) -> DataFrame:
    """accessibility_stop per month and stop across all report routes, trips and days."""
    return _fare_based(data, scope, STOP_MONTH_GRAIN, bicycle_type)


def accessibility_stop_per_event(
    data: TransitData, scope: Scope = DEFAULT_SCOPE, bicycle_type: int = BICYCLE_FARE_TYPE
) -> DataFrame:
    """Per stop grain, each visit's lift cycles once plus the bicycle fares recorded at it
    (whatever their date or operated record), including visits without fare rows.

    Bicycle rows are summed per visit before the join, so the visit side joins at most one row
    each and a visit with many fare rows does not multiply its cycles.
    """
    bikes_per_visit = (
        data.fare_event.where(F.col("fare_type_key") == bicycle_type)
        .groupBy("stop_event_key")
        .agg(F.sum("fare_count").cast("long").alias("bikes"))
    )
    visits = (
        labelled_visits(data, scope)
        .withColumnRenamed("day_name", "day_of_week")
        .withColumnRenamed("trip_name", "trip")
        .join(bikes_per_visit, "stop_event_key", "left")
    )
    groups = visits.groupBy(*STOP_GRAIN).agg(
        F.sum(F.coalesce(F.col("bikes"), F.lit(0).cast("long"))).alias("bike_count"),
        F.sum(F.coalesce(F.col("wheelchair_cycles"), F.lit(0))).cast("long").alias("wheelchair_count"),
    )
    return _with_total(groups, STOP_GRAIN)


accessibility_stop_job = stored_job(accessibility_stop)
accessibility_trip_job = job(accessibility_trip)
accessibility_route_job = job(accessibility_route)
accessibility_stop_month_job = job(accessibility_stop_month)
accessibility_stop_per_event_job = job(accessibility_stop_per_event)
