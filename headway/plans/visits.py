"""Stop visits made ready for analysis, with those that cannot be labelled set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.plans.quality import stop_event_dedup
from headway.sources.store import job_dir, latest, publish
from headway.sources.tables import TransitData

# References that every visit must resolve, in the order in which a broken one is named.
REFERENCES = {"arrive_date_key": "calendar", "route_key": "route", "pattern_key": "trip_pattern", "pattern_point_key": "pattern_point"}
CLEAN_COLUMNS = (
    "stop_event_key", "completed_key", "full_date", "route_short_name", "route_name", "direction", "trip_name",
    "point_sequence", "is_time_point", "stop_code", "stop_name", "scheduled_arrive", "actual_arrive", "scheduled_depart",
    "actual_depart", "board_count", "alight_count", "passenger_load", "wheelchair_cycles", "in_between",
)


def referenced_visits(data: TransitData) -> DataFrame:
    """Visits without repeated recordings, with the labels of the reference tables in place of their own copies, and
    ``reason``: the first of their four references that is null or has no match, null if all hold."""
    visits = stop_event_dedup(data).drop("route_short_name", "direction_key", "stop_code", "stop_name")
    labels = {
        "arrive_date_key": data.calendar.select(F.col("date_key").alias("arrive_date_key"), "full_date"),
        "route_key": data.route.select("route_key", "route_short_name", "route_name"),
        "pattern_key": data.trip_pattern.join(data.direction, "direction_key", "left").select("pattern_key", F.col("direction_name").alias("direction")),
        "pattern_point_key": data.pattern_point.select("pattern_point_key", "point_sequence", "is_time_point", "stop_code"),
    }
    reason = F.coalesce(*[F.when(F.col(f"has_{key}").isNull(), key) for key in REFERENCES]).alias("reason")
    for key, name in REFERENCES.items():
        visits = visits.join(data.lookup(name, labels[key].withColumn(f"has_{key}", F.lit(True))), key, "left")
    return visits.select("*", reason).drop(*[f"has_{key}" for key in REFERENCES])


def clean_stop_visits(data: TransitData, target: str) -> DataFrame:
    """Write all visits ready for analysis to ``target/clean``, by date, and the others as they came, with the reason, to
    ``target/quarantine``; returns the clean ones. A rerun replaces both tables.

    Together the two tables hold each visit of ``stop_event_dedup`` once. Clean visits carry the trip that they belong
    to and the official name of their stop, each null if there is none.
    """
    spark = data.spark
    visits = referenced_visits(data)
    broken = visits.where("reason is not null").select("stop_event_key", "reason")
    publish(data.stop_event.join(broken, "stop_event_key"), f"{target}/quarantine")
    names = data.table("stop").groupBy("stop_code").agg(F.min_by("stop_name", "stop_key").alias("stop_name"))
    clean = visits.where("reason is null").join(names, "stop_code", "left").join(data.table("visit_trip"), "stop_event_key", "left")
    clean = clean.select(*CLEAN_COLUMNS)
    publish(clean.hint("rebalance", "full_date"), f"{target}/clean", ("full_date",))
    return latest(spark, f"{target}/clean", clean.schema)


def clean_stop_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """clean_stop_visits over the tables under a folder, written to the session's work folder."""
    return clean_stop_visits(TransitData.load(spark, root), job_dir(spark, "clean_stop_visits", root))
