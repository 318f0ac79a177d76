"""The state of every operated trip while stop visits arrive, and alerts for trips that fall silent.

Spark keeps each trip's latest visit as streaming state, without a watermark, so that a late visit, however late,
corrects its trip. A trip is silent against the newest visit of all trips, so it is found out by the visits of others.
After every micro-batch three tables are published, tagged with the batch's number: ``positions``, ``status`` and
``alerts``. An alert names a trip and when it was last seen; a batch that is repeated after a stop finds its alerts
again instead of adding to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.functions.time import seconds_between
from headway.sources.store import complete_versions, job_dir, latest, publish
from headway.sources.tables import TransitData, table_path
from headway.streaming.reports import STATE_VERSION, start_report_stream

SILENCE = dt.timedelta(minutes=15)


def trip_positions(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Stop, time and delay of the latest visit of each operated trip, of all dates and routes, and whether any of its
    visits was at the end of its pattern. A visit counts from its departure, else from its arrival."""
    points = data.pattern_point.select("pattern_key", "pattern_point_key", "point_sequence")
    last = points.groupBy("pattern_key").agg(F.max("point_sequence").alias("point_sequence"))
    ends = points.join(last, ["pattern_key", "point_sequence"]).select("pattern_key", "pattern_point_key", F.lit(True).alias("at_end")).distinct()
    left = F.col("actual_depart").isNotNull()
    visits = data.stop_event.where("actual_depart is not null or actual_arrive is not null").select(
        "stop_event_key", "pattern_key", "pattern_point_key", "stop_code", F.coalesce("actual_depart", "actual_arrive").alias("last_seen"),
        F.when(left, F.col("scheduled_depart")).otherwise(F.col("scheduled_arrive")).alias("scheduled"),
    )
    known = visits.join(data.table("visit_trip").where("completed_key is not null"), "stop_event_key")
    known = known.join(data.lookup("pattern_point", ends), ["pattern_key", "pattern_point_key"], "left")
    delay = seconds_between(F.col("scheduled"), F.col("last_seen")).alias("delay_seconds")
    newest = F.max(F.struct("last_seen", (-F.col("stop_event_key")).alias("turn"), "stop_code", delay)).alias("at")
    trips = known.groupBy("completed_key").agg(newest, F.coalesce(F.bool_or("at_end"), F.lit(False)).alias("finished"))
    return trips.select("completed_key", "at.stop_code", "at.last_seen", "at.delay_seconds", "finished")


def trip_status(positions: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """``positions`` with each trip's state: finished, else silent if it was last seen more than ``silence`` before the
    newest visit of all trips, else running."""
    newest = positions.agg(F.max("last_seen")).first()[0]
    silent = F.col("last_seen") < F.lit(None if newest is None else newest - silence).cast("timestamp_ntz")
    status = F.when(F.col("finished"), "finished").when(silent, "silent").otherwise("running").alias("status")
    return positions.select("completed_key", "stop_code", "last_seen", "delay_seconds", status)


def live_trip_status(
    data: TransitData, source: str, target: str, checkpoint: str, silence: dt.timedelta = SILENCE, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every stop visit file now present at ``source``, and return the stored state of all trips."""
    spark = data.spark

    def store(batch: DataFrame, number: int) -> None:
        tag = f"{number:012d}"
        publish(batch, f"{target}/positions", tag=tag)
        publish(trip_status(latest(spark, f"{target}/positions"), silence), f"{target}/status", tag=tag)
        alerts = latest(spark, f"{target}/status").where("status = 'silent'").select("completed_key", "stop_code", "last_seen", F.lit(number).cast("long").alias("batch"))
        if complete_versions(spark, f"{target}/alerts"):
            earlier = latest(spark, f"{target}/alerts").where(F.col("batch") < number)
            alerts = earlier.union(alerts.join(earlier, ["completed_key", "last_seen"], "left_anti").select(alerts.columns))
        publish(alerts, f"{target}/alerts", tag=tag)

    start_report_stream(
        trip_positions, data, "stop_event", source, target, checkpoint, DEFAULT_SCOPE, max_files_per_trigger, store=store
    ).awaitTermination()
    return latest(spark, f"{target}/status")


def live_trip_status_job(spark: SparkSession, root: str) -> DataFrame:
    """live_trip_status over the stop visit files under a folder of tables, with its state and tables in the session's
    work folder."""
    source = table_path(root, "stop_event", spark)
    state = job_dir(spark, "live_trip_status", source, f"state version {STATE_VERSION}")
    return live_trip_status(TransitData.load(spark, root), source, f"{state}/result", f"{state}/checkpoint")
