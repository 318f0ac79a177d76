"""Boardings and fares of each operated trip, matched while both arrive as streams.

Both streams run as one query, whose state holds the boardings of each visit and each distinct fare row with the times it
came. There is no watermark: a fare finds its visit however long before or after it arrives. After every micro-batch the
state is stored once, and from it two tables, tagged with the batch's number: ``trips``, and ``set_aside`` with the fare
rows whose visit has not come. A batch that is repeated after a stop replaces its tables, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.operators.facts import passenger_fares
from headway.sources.store import job_dir, latest, publish
from headway.sources.tables import TransitData, table_path
from headway.streaming.reports import STATE_VERSION, read_stream, stream_source

#: Boardings, or fares, from which their absence on the other side is an alarm.
ENOUGH = 10
FARE_COLUMNS = ("event_date_key", "completed_key", "stop_event_key", "fare_type_key", "fare_count")


def arrivals(visits: DataFrame, fares: DataFrame) -> DataFrame:
    """Visits and fare rows in one table, each distinct row once: ``boards`` of a visit, ``copies`` of a fare row."""
    came = visits.select(*[F.col(c) if c == "stop_event_key" else F.lit(None).cast(fares.schema[c].dataType).alias(c) for c in FARE_COLUMNS], F.lit(True).alias("is_visit"), "board_count")
    paid = fares.select(*FARE_COLUMNS, F.lit(False).alias("is_visit"), F.lit(None).cast("int").alias("board_count"))
    return came.union(paid).groupBy(*FARE_COLUMNS, "is_visit").agg(F.sum("board_count").alias("boards"), F.count(F.lit(1)).alias("copies"))


def matched_trips(found: DataFrame, visit_trip: DataFrame, scope: Scope = DEFAULT_SCOPE, enough: int = ENOUGH) -> DataFrame:
    """Boardings and passenger fares of every trip with a visit in ``found`` (a table of ``arrivals``), and ``alarm``: the
    side that seems broken, as it has nothing where the other one has ``enough`` or more."""
    visits = found.where("is_visit").select("stop_event_key", "boards").join(visit_trip.where("completed_key is not null"), "stop_event_key")
    fares = passenger_fares(found.where("not is_visit"), scope, require_count=False)
    paid = fares.groupBy("stop_event_key").agg(F.sum(F.col("fare_count") * F.col("copies")).alias("fares"))
    trips = visits.join(paid, "stop_event_key", "left").groupBy("completed_key").agg(
        F.sum("boards").alias("boards"), F.coalesce(F.sum("fares"), F.lit(0)).cast("long").alias("fares")
    )
    silent_box = (F.col("boards") >= enough) & (F.col("fares") == 0)
    silent_counter = (F.coalesce("boards", F.lit(0)) == 0) & (F.col("fares") >= enough)
    return trips.withColumn("alarm", F.when(silent_box, "fare box").when(silent_counter, "counter"))


def fares_without_visit(found: DataFrame) -> DataFrame:
    """The fare rows of ``found``, repeated as they came, whose visit it lacks."""
    fares = found.where("not is_visit").join(found.where("is_visit").select("stop_event_key"), "stop_event_key", "left_anti")
    return fares.select(*FARE_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def fare_visit_stream(
    data: TransitData, visit_source: str, fare_source: str, target: str, checkpoint: str, enough: int = ENOUGH, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every visit and fare file now present, and return the stored trips."""
    spark = data.spark
    visits, fares = (read_stream(spark, path, name, max_files_per_trigger) for path, name in ((visit_source, "stop_event"), (fare_source, "fare_event")))

    def store(batch: DataFrame, number: int) -> None:
        tag = f"{number:012d}"
        publish(batch, f"{target}/arrivals", tag=tag)
        found = latest(spark, f"{target}/arrivals", batch.schema)
        publish(matched_trips(found, data.table("visit_trip"), enough=enough), f"{target}/trips", tag=tag)
        publish(fares_without_visit(found), f"{target}/set_aside", tag=tag)

    versions = "".join(stream_source(spark, path)[1] for path in (visit_source, fare_source))
    query = arrivals(visits, fares).writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint + versions)
    query.trigger(availableNow=True).start().awaitTermination()
    return latest(spark, f"{target}/trips")


def fare_visit_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """fare_visit_stream over the files under a folder of tables, with its state and tables in the session's work folder."""
    sources = [table_path(root, name, spark) for name in ("stop_event", "fare_event")]
    state = job_dir(spark, "fare_visit_stream", *sources, f"state version {STATE_VERSION}")
    return fare_visit_stream(TransitData.load(spark, root), *sources, f"{state}/result", f"{state}/checkpoint")
