"""Automatic passenger counter reports: boardings, alightings and passenger load.

Inputs are stop visits labelled through the calendar (arrival date), the route table and the
visit's pattern. Averages are integer means truncated toward zero; medians are exact unless a
report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, MULTI_YEAR_SCOPE, Scope
from headway.functions.arithmetic import mean
from headway.operators.facts import STOP_FACTS_COLUMNS, labelled_visits
from headway.operators.measures import approx_median, exact_median, load_profile
from headway.plans.jobs import job, stored_job
from headway.sources.tables import TransitData

ROUTE_GRAIN = ["month_number", "month_name", "day_of_week", "route_short_name", "route_name", "direction"]
TRIP_GRAIN = ROUTE_GRAIN + ["trip"]
STOP_GRAIN = TRIP_GRAIN + ["stop_code", "stop_name"]


def stop_facts(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Stop visits of the window and routes, labelled with date, route and direction: the shared
    input of the counter reports. Nothing is filtered on counts, times or in_between."""
    return labelled_visits(data, scope).select(*STOP_FACTS_COLUMNS)


def counter_rows(data: TransitData, scope: Scope) -> DataFrame:
    return (
        labelled_visits(data, scope)
        .withColumnRenamed("day_name", "day_of_week")
        .withColumnRenamed("trip_name", "trip")
    )


def _complete_counts(rows: DataFrame) -> DataFrame:
    return rows.where(
        F.col("board_count").isNotNull()
        & F.col("alight_count").isNotNull()
        & F.col("passenger_load").isNotNull()
    )


def apc_route(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Boardings, alightings and mean, median and peak load per month, day of week, route and
    direction, over visits with all three counts."""
    return _complete_counts(counter_rows(data, scope)).groupBy(*ROUTE_GRAIN).agg(*load_profile(scope))


def apc_trip(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """apc_route per trip as well."""
    return _complete_counts(counter_rows(data, scope)).groupBy(*TRIP_GRAIN).agg(*load_profile(scope))


def apc_route_by_year(data: TransitData, scope: Scope = MULTI_YEAR_SCOPE) -> DataFrame:
    """apc_route over a multi-year window, the calendar year added to the grain."""
    rows = _complete_counts(counter_rows(data, scope))
    return rows.groupBy("year", *ROUTE_GRAIN).agg(*load_profile(scope))


def apc_route_approx(
    data: TransitData, scope: Scope = DEFAULT_SCOPE, accuracy: int = 10_000
) -> DataFrame:
    """apc_route with the median load from a fixed-size quantile sketch (rank error at most
    1/accuracy of the group), for histories too long for exact medians."""
    rows = _complete_counts(counter_rows(data, scope))
    return rows.groupBy(*ROUTE_GRAIN).agg(
        *load_profile(scope, median=lambda c: approx_median(c, accuracy))
    )


def ridership_totals(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Boardings and alightings of every trip, direction, route and month, and of the whole, in one table.

    ``level`` says what a row sums: ``trip``, ``direction``, ``route``, ``month`` or ``all``. Columns below that level are
    null; so is the trip of trips without a name, which their level tells apart. Visits are summed once, per trip, and
    the coarser levels from those sums.
    """
    keys = ["month_number", "route_short_name", "direction", "trip"]
    rows = _complete_counts(counter_rows(data, scope)).groupBy(*keys).agg(
        F.sum("board_count").alias("boards"), F.sum("alight_count").alias("alights"), F.count(F.lit(1)).alias("visits")
    )
    names = F.create_map(*[F.lit(x) for pair in ((0, "trip"), (1, "direction"), (3, "route"), (7, "month"), (15, "all")) for x in pair])
    sums = rows.rollup(*keys).agg(
        F.grouping_id().cast("int").alias("grouping"), F.sum("boards").alias("total_boards"), F.sum("alights").alias("total_alights"),
        F.sum("visits").alias("observation_count"),
    )
    return sums.select(names[F.col("grouping")].alias("level"), *keys, "total_boards", "total_alights", "observation_count")


def _stop_measures(scope: Scope) -> list:
    return [
        F.sum("board_count").alias("total_boards"),
        mean("board_count", scope.integer_avg).alias("average_boards"),
        F.max("board_count").alias("maximum_boards"),
        F.sum("alight_count").alias("total_alights"),
        mean("alight_count", scope.integer_avg).alias("average_alights"),
        F.max("alight_count").alias("maximum_alights"),
        F.count(F.lit(1)).alias("observation_count"),
    ]


def _boards_and_alights(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("board_count").isNotNull() & F.col("alight_count").isNotNull())


def apc_stop(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Total, mean and peak boardings and alightings per stop (the visit's stop code and name,
    compared exactly), over visits with both counts; the load may be missing."""
    rows = _boards_and_alights(counter_rows(data, scope))
    return rows.groupBy(*STOP_GRAIN).agg(*_stop_measures(scope))


def apc_stop_load(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """apc_stop plus mean, median and peak passenger load over the visits that have a load;
    all three are null for a stop without any."""
    rows = _boards_and_alights(counter_rows(data, scope))
    return rows.groupBy(*STOP_GRAIN).agg(
        *_stop_measures(scope),
        mean("passenger_load", scope.integer_avg).alias("average_passenger_load"),
        exact_median("passenger_load").alias("median_passenger_load"),
        F.max("passenger_load").alias("maximum_passenger_load"),
    )


def busiest_stops(data: TransitData, scope: Scope = DEFAULT_SCOPE, top: int = 10) -> DataFrame:
    """The ``top`` stops by counted boardings on each route (ties by stop code), ranked 1, 2, 3.

    Boardings are summed per stop before ranking, so the window only sees one row per route and
    stop, and Spark limits each route to ``top`` rows before the final ranking exchange.
    """
    rows = counter_rows(data, scope).where(
        F.col("board_count").isNotNull() & F.col("stop_code").isNotNull()
    )
    totals = rows.groupBy("route_short_name", "route_name", "stop_code").agg(
        F.sum("board_count").alias("total_boards")
    )
    order = Window.partitionBy("route_short_name", "route_name").orderBy(
        F.col("total_boards").desc(), F.col("stop_code").asc()
    )
    return totals.withColumn("stop_rank", F.row_number().over(order)).where(
        F.col("stop_rank") <= top
    )


stop_facts_job = stored_job(stop_facts, by=("full_date",))
apc_route_job = stored_job(apc_route)
apc_trip_job = stored_job(apc_trip)
apc_stop_job = stored_job(apc_stop)
apc_stop_load_job = job(apc_stop_load)
apc_route_by_year_job = job(apc_route_by_year)
apc_route_approx_job = job(apc_route_approx)
ridership_totals_job = job(ridership_totals)
busiest_stops_job = job(busiest_stops)
