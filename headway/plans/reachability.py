"""Where riders can get to by timetable in a given time, changing buses on the way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.operators.facts import calendar_window
from headway.plans.apc import stop_facts
from headway.plans.jobs import job
from headway.sources.store import work_dir
from headway.sources.tables import TransitData

START = dt.time(8)
LIMIT = dt.timedelta(minutes=60)
ORIGIN_NAME = "Transit Center"


def stop_reachability(
    data: TransitData, scope: Scope = DEFAULT_SCOPE, start: dt.time = START, limit: dt.timedelta = LIMIT, origins: list[str] | None = None
) -> DataFrame:
    """Stops reached from each origin by riders who are there at ``start``, on every date of the scope: the earliest
    arrival within ``limit`` (under a day), and the fewest trips that achieve it.

    ``origins`` are stop codes; by default the stops named as transit centers. A rider changes at one stop, without
    walking or least wait. The search goes by rounds, one for each further trip: riders at stops reached earlier than
    before board every trip that leaves later, and leave it at each later stop. Dates and origins are searched
    together, and each round is stored, so that none is repeated when an executor is lost.
    """
    spark = data.spark
    work_dir(spark)
    after = F.lit(dt.datetime.combine(dt.date(1970, 1, 1), start) - dt.datetime(1970, 1, 1))

    def in_time(column: str):
        """The date whose search a time falls into, if it does."""
        day = (F.col(column) - after).cast("date")
        return F.when(F.col(column) <= day.cast("timestamp_ntz") + after + F.lit(limit), day)

    visits = stop_facts(data, scope).where("in_between <> 1 and stop_code is not null and scheduled_arrive is not null and scheduled_depart is not null")
    visits = visits.select("stop_event_key", "stop_code", "scheduled_arrive", "scheduled_depart", in_time("scheduled_arrive").alias("arrive_day"), in_time("scheduled_depart").alias("depart_day"))
    trips = data.table("visit_trip").where("completed_key is not null")
    timetable = visits.where("arrive_day is not null or depart_day is not null").join(trips, "stop_event_key").drop("stop_event_key").distinct().checkpoint()
    boardings = timetable.where("depart_day is not null").select(F.col("depart_day").alias("service_date"), "completed_key", "stop_code", "scheduled_depart")
    leavings = timetable.where("arrive_day is not null").select(F.col("arrive_day").alias("service_date"), "completed_key", "stop_code", "scheduled_arrive")

    stops = data.table("stop").where(F.col("stop_name").contains(ORIGIN_NAME) if origins is None else F.col("stop_code").isin(*origins))
    stops = stops.select(F.col("stop_code").alias("from_stop_code")).distinct()
    days = calendar_window(data, scope, "date_key").select(F.col("full_date").alias("service_date")).distinct()
    # A place on a date: each date of the scope holds each origin once.
    begun = days.withColumn("from_stop_code", F.explode(F.lit([r[0] for r in stops.collect()]).cast("array<string>")))
    place = ["service_date", "from_stop_code", "stop_code"]
    reached = begun.select("*", F.col("from_stop_code").alias("stop_code"), (F.col("service_date").cast("timestamp_ntz") + after).alias("arrival"), F.lit(0).alias("trips")).checkpoint()
    newest, count = reached, 0
    while not newest.isEmpty():
        count += 1
        boarded = newest.join(boardings, ["service_date", "stop_code"]).where("scheduled_depart >= arrival")
        boarded = boarded.groupBy("service_date", "from_stop_code", "completed_key").agg(F.min("scheduled_depart").alias("boarded"))
        found = boarded.join(leavings, ["service_date", "completed_key"]).where("scheduled_arrive >= boarded")
        found = found.groupBy(*place).agg(F.min("scheduled_arrive").alias("arrival"))
        before = reached.select(*place, F.col("arrival").alias("before"))
        newest = found.join(before, place, "left").where("before is null or arrival < before").select(*place, "arrival", F.lit(count).alias("trips")).checkpoint()
        best = F.min(F.struct("arrival", "trips")).alias("best")
        reached = reached.union(newest).groupBy(*place).agg(best).select(*place, "best.*").checkpoint()
    return reached.where("stop_code <> from_stop_code").select("service_date", "from_stop_code", F.col("stop_code").alias("to_stop_code"), "arrival", "trips")


stop_reachability_job = job(stop_reachability)
