"""Reports on how delays spread over the trips of a vehicle block."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, LATE_LIMIT_SECONDS, Scope
from headway.functions.time import seconds_between
from headway.operators.facts import revenue_trips
from headway.plans.jobs import job
from headway.sources.tables import TransitData


def delay_propagation(data: TransitData, scope: Scope = DEFAULT_SCOPE, late: int = LATE_LIMIT_SECONDS) -> DataFrame:
    """Runs of neighbouring trips of one block and date that all end more than ``late`` seconds late: where each began,
    how long it lasted, how late it got, and whether a later trip was back on time.

    Trips follow each other by scheduled start. A trip that was recorded as operated more than once counts once, by its
    first record; trips without both end times are left out.
    """
    trips = revenue_trips(data, scope).where("scheduled_end is not null and actual_end is not null")
    delay = seconds_between(F.col("scheduled_end"), F.col("actual_end"))
    once = trips.groupBy("work_item_key").agg(
        F.min_by(F.struct("full_date", "block_key", "route_short_name", "scheduled_start", delay.alias("delay")), "completed_key").alias("trip")
    )
    in_turn = Window.partitionBy("full_date", "block_key").orderBy("scheduled_start", "work_item_key")
    is_late = F.col("delay") > late
    # All trips of a run have the same number of punctual ones before them.
    runs = once.select("work_item_key", "trip.*").select(
        "*", F.count_if(~is_late).over(in_turn).alias("run"), F.lead("work_item_key").over(in_turn).isNull().alias("ends_block")
    )
    first = F.min(F.struct("scheduled_start", "work_item_key", "route_short_name", "delay")).alias("first")
    found = runs.where(is_late).groupBy("full_date", "block_key", "run").agg(
        first, F.count(F.lit(1)).alias("late_trips"), F.max("delay").alias("maximum_delay_seconds"), (~F.bool_or("ends_block")).alias("recovered")
    )
    return found.select(
        "full_date", "block_key", F.col("first.work_item_key").alias("first_work_item_key"), F.col("first.route_short_name").alias("first_route"),
        "late_trips", F.col("first.delay").alias("first_delay_seconds"), "maximum_delay_seconds", "recovered",
    )


delay_propagation_job = job(delay_propagation)
