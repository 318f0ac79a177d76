"""Reports on how full operated trips are, and on boardings where counters gave nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.functions.arithmetic import mean, pct, ratio_whole
from headway.operators.facts import revenue_trips, trip_visits
from headway.plans.jobs import job
from headway.plans.quality import stop_event_dedup
from headway.sources.store import job_dir, latest, publish
from headway.sources.tables import TransitData

ROUTE_GRAIN = ["month_number", "month_name", "route_short_name", "route_name"]
SEATS = 40
CROWDED_ABOVE = 1.0


def trip_loads(data: TransitData, scope: Scope = DEFAULT_SCOPE, seats: int = SEATS) -> DataFrame:
    """Every operated trip with its largest counted load, and that load over the vehicle's seats.

    Trips without a counted load are left out. A vehicle that is unknown, or has no seat count
    above 0, is taken to have ``seats``.
    """
    trips = revenue_trips(data, scope).select("completed_key", *ROUTE_GRAIN)
    counted = trip_visits(data, trips).where("passenger_load is not null").select("stop_event_key", "passenger_load")
    peaks = counted.join(data.table("visit_trip"), "stop_event_key").groupBy("completed_key").agg(
        F.max("passenger_load").alias("peak_load")
    )
    vehicles = data.table("trip_vehicle").where("seat_count > 0").select("completed_key", "seat_count")
    factor = F.col("peak_load") / F.coalesce("seat_count", F.lit(seats))
    return (
        trips.join(peaks, "completed_key")
        .join(vehicles, "completed_key", "left")
        .select("completed_key", *ROUTE_GRAIN, "peak_load", factor.alias("load_factor"))
    )


def load_factor_peak(trips: DataFrame, crowded_above: float = CROWDED_ABOVE, integer_avg: bool = True) -> DataFrame:
    """Peak loads and load factors of ``trip_loads`` per month and route, and the share of trips
    whose load factor is above ``crowded_above``."""
    routes = trips.groupBy(*ROUTE_GRAIN).agg(
        F.count(F.lit(1)).alias("counted_trips"),
        mean("peak_load", integer_avg).alias("average_peak_load"),
        F.max("peak_load").alias("maximum_peak_load"),
        # Sums of decimals, unlike those of doubles, do not depend on the order of the rows.
        F.avg(F.col("load_factor").cast("decimal(28,18)")).cast("double").alias("average_load_factor"),
        F.max("load_factor").alias("maximum_load_factor"),
        F.count_if(F.col("load_factor") > crowded_above).alias("crowded_trips"),
    )
    return routes.withColumn("pct_crowded", pct(F.col("crowded_trips"), F.col("counted_trips")))


def load_factor_peak_job(
    spark: SparkSession, root: str, seats: int = SEATS, crowded_above: float = CROWDED_ABOVE
) -> DataFrame:
    """The report over the tables under ``root``. Its trips are stored once, and the crowded ones
    among them as a list of their own, ``crowded_trips``."""
    base = job_dir(spark, "load_factor_peak", root, f"seats={seats}", f"crowded_above={crowded_above}")
    publish(trip_loads(TransitData.load(spark, root), seats=seats), f"{base}/trips")
    trips = latest(spark, f"{base}/trips")
    crowded = trips.where(F.col("load_factor") > crowded_above)
    publish(crowded.select("completed_key", "peak_load", "load_factor"), f"{base}/crowded_trips")
    return load_factor_peak(trips, crowded_above)


def estimated_boardings(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Boardings of all operated trips per month, service day type, route and direction, scaled up
    from the trips whose counter gave any; null where none did.

    A trip that was recorded as operated more than once is one trip with all of its visits, and a
    visit that was recorded twice counts once.
    """
    grain = [*ROUTE_GRAIN[:2], "service_day_category", *ROUTE_GRAIN[2:], "direction"]
    visits = stop_event_dedup(data).where("board_count is not null").select("stop_event_key", "board_count")
    boards = visits.join(data.table("visit_trip"), "stop_event_key").groupBy("completed_key").agg(
        F.sum("board_count").alias("boards")
    )
    records = revenue_trips(data, scope).withColumnRenamed("direction_scheduled", "direction")
    trips = records.join(boards, "completed_key", "left").groupBy("work_item_key", *grain).agg(F.sum("boards").alias("boards"))
    totals = trips.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("operated_trips"),
        F.count("boards").alias("counted_trips"),
        F.coalesce(F.sum("boards"), F.lit(0)).cast("long").alias("counted_boards"),
    )
    scaled = ratio_whole(F.col("counted_boards") * F.col("operated_trips"), F.col("counted_trips"))
    return totals.withColumn("estimated_boards", scaled)


estimated_boardings_job = job(estimated_boardings)
