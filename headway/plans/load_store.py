"""Passenger load percentiles of any period, from small stored daily summaries.

The store holds one KLL sketch of the loads per date, route and direction, with their number and the largest one.
Sketches of several days merge into one of the same size, so a period is answered without reading any visit. Each
update writes the dates that it covers as a new version, and readers take every date from the newest version that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, DateWindow, Scope
from headway.operators.facts import calendar_window
from headway.plans.apc import stop_facts
from headway.sources.store import complete_versions, job_dir, publish
from headway.sources.tables import TransitData

# Values that a sketch keeps on each level, about: ranks are off by half a percent at most, almost always.
SKETCH_SIZE = 800
PERCENTILES = {"p50_load": 0.50, "p85_load": 0.85, "p95_load": 0.95}
GROUP = ["route_short_name", "direction"]


def store_loads(data: TransitData, target: str, scope: Scope = DEFAULT_SCOPE) -> None:
    """Add the summaries of the scope's dates to the store at ``target``, replacing those that it has of these dates.

    Only visits of these dates are read. A date without any visit is stored as such.
    """
    loads = stop_facts(data, scope).where("passenger_load is not null")
    daily = loads.groupBy("full_date", *GROUP).agg(
        F.kll_sketch_agg_bigint(F.col("passenger_load").cast("long"), SKETCH_SIZE).alias("sketch"),
        F.count(F.lit(1)).alias("observation_count"),
        F.max("passenger_load").alias("maximum_load"),
    )
    days = calendar_window(data, scope, "date_key").select("full_date").distinct()
    publish(days.join(daily, "full_date", "left"), target)


def stored_loads(spark: SparkSession, target: str) -> DataFrame:
    """The store's current summaries."""
    versions = complete_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no load summaries at {target}")
    rows = spark.read.option("basePath", target).parquet(*[f"{target}/{v}" for v in versions])
    order = F.array_position(F.lit(versions), F.concat(F.lit("version="), F.col("version"))).alias("turn")
    rows = rows.select("*", order).drop("version")
    newest = rows.groupBy("full_date").agg(F.max("turn").alias("turn"))
    return rows.join(newest, ["full_date", "turn"], "left_semi").where("sketch is not null").drop("turn")


def load_percentiles(summaries: DataFrame, period: str | None = None, window: DateWindow | None = None) -> DataFrame:
    """Loads of each route and direction over the days of ``window``, named ``period``; without a window, of each month
    and year. Counts and the largest load are exact, percentiles approximate."""
    if window is None:
        named = F.explode(F.array(F.date_format("full_date", "yyyy-MM"), F.date_format("full_date", "yyyy"))).alias("period")
        rows = summaries.select("*", named)
    else:
        inside = (F.col("full_date") >= F.lit(window.start)) & (F.col("full_date") < F.lit(window.end))
        rows = summaries.where(inside).withColumn("period", F.lit(period or f"{window.start} to {window.end}"))
    merged = rows.groupBy("period", *GROUP).agg(
        F.sum("observation_count").alias("observation_count"), F.max("maximum_load").alias("maximum_load"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in PERCENTILES.items()]
    return merged.select("period", *GROUP, "observation_count", "maximum_load", *quantiles)


def load_quantile_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of the report year stored in the session's work folder, and its months and year answered from them."""
    target = job_dir(spark, "load_quantile_store", root)
    store_loads(TransitData.load(spark, root), target)
    return load_percentiles(stored_loads(spark, target))
