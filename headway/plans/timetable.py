"""The timetable as the text files that journey planners read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.functions.time import seconds_between
from headway.operators.facts import revenue_trips, scheduled_revenue_work, trip_visits
from headway.sources.store import job_dir, latest, new_version, publish
from headway.sources.tables import TransitData

BUS = 3  # route_type of a bus route
ADDED = 1  # exception_type of a date with service


def point_offsets(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Seconds from a trip's scheduled start to its scheduled arrival at, and departure from, each point of a pattern.

    The schedule of work has no times along the way, so they come from the visits of the trips operated: the most
    frequent offset counts, of equally frequent ones the smallest. Tasks pass on counts per offset, not visits.
    """
    trips = revenue_trips(data, scope).select("completed_key", "scheduled_start")
    visits = trip_visits(data, trips).select("stop_event_key", "pattern_point_key", "scheduled_arrive", "scheduled_depart")
    made = visits.join(data.table("visit_trip"), "stop_event_key").join(trips, "completed_key")

    def usual(time: str) -> Column:
        return F.mode(seconds_between(F.col("scheduled_start"), F.col(time)), True)

    return made.groupBy("pattern_point_key").agg(usual("scheduled_arrive").alias("arrive_offset"), usual("scheduled_depart").alias("depart_offset"))


def stop_times(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """When each scheduled revenue trip, operated or not, calls at each point of its pattern.

    Times are clock times since midnight of the service date, so that a trip goes on after 23:59:59 with 24:00:00. They
    are null where no trip has shown the point's offset, or where they would lie before that midnight.
    """
    order = Window.partitionBy("pattern_key").orderBy("point_sequence", "pattern_point_key")
    points = data.pattern_point.withColumn("stop_sequence", F.row_number().over(order)).join(point_offsets(data, scope), "pattern_point_key", "left")
    begin = seconds_between(F.col("full_date").cast("timestamp_ntz"), F.col("scheduled_start"))
    trips = scheduled_revenue_work(data, scope).select("pattern_key", F.col("full_date").alias("service_date"), F.col("work_item_key").alias("trip_id"), begin.alias("begin"))

    def clock(offset: str) -> Column:
        time = F.col("begin") + F.col(offset)
        return F.when(time >= 0, F.format_string("%02d:%02d:%02d", F.floor(time / 3600), F.floor(time / 60) % 60, time % 60))

    return trips.join(points, "pattern_key").select(
        "service_date", "trip_id", "stop_sequence", F.col("stop_code").alias("stop_id"), clock("arrive_offset").alias("arrival_time"),
        clock("depart_offset").alias("departure_time"), F.when(F.col("is_time_point"), 1).otherwise(0).alias("timepoint"),
    )


def timetable_problems(trips: DataFrame, times: DataFrame) -> DataFrame:
    """``trip_id`` and ``problem`` of each of ``trips`` that has no stops, lacks times or runs backwards in time."""
    calls = F.array_sort(F.collect_list(F.struct("stop_sequence", F.array("arrival_time", "departure_time").alias("times"))))
    told = F.flatten(calls["times"])
    found = times.groupBy("trip_id").agg(told.alias("told")).withColumn("known", F.array_compact("told"))
    problems = F.array_compact(F.array(
        F.when(F.col("told").isNull(), "no stops"),
        F.when(F.size("known") < F.size("told"), "missing times"),
        F.when(F.sort_array("known") != F.col("known"), "times running backwards"),
    ))
    return trips.select("trip_id").distinct().join(found, "trip_id", "left").select("trip_id", F.explode(problems).alias("problem"))


def timetable_feed(data: TransitData, target: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write the feed to a new folder in ``target/feed``, and return its stop times.

    The feed has comma-separated files with header lines in the folders ``routes``, ``calendar_dates``, ``trips`` and
    ``stop_times``, as in GTFS, and ``problems``, the last one written: trips to look into before the feed is given
    out. Every service date is a service of its own, since the schedule is kept by date.
    """
    publish(stop_times(data, scope), f"{target}/stop_times")
    times = latest(data.spark, f"{target}/stop_times")
    day = F.date_format("full_date", "yyyyMMdd")
    trips = scheduled_revenue_work(data, scope).select(
        F.col("route_short_name").alias("route_id"), "route_name", day.alias("service_id"), F.col("work_item_key").alias("trip_id"), F.col("trip_name").alias("trip_short_name"),
    )
    files = {
        "routes": trips.groupBy("route_id").agg(F.min("route_name").alias("route_long_name")).select("route_id", F.col("route_id").alias("route_short_name"), "route_long_name", F.lit(BUS).alias("route_type")),
        "calendar_dates": trips.select("service_id", F.col("service_id").alias("date"), F.lit(ADDED).alias("exception_type")).distinct(),
        "trips": trips.drop("route_name"),
        "stop_times": times.select("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "timepoint"),
        "problems": timetable_problems(trips, times),
    }
    folder = f"{target}/feed/{new_version()}"
    for name, rows in files.items():
        # Quotes inside values are doubled, as other readers of such files expect.
        rows.write.csv(f"{folder}/{name}", header=True, escape='"')
    return times


def timetable_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """timetable_feed over the tables under a folder, written to the session's work folder."""
    return timetable_feed(TransitData.load(spark, root), job_dir(spark, "timetable_feed", root))
