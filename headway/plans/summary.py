"""Monthly route summary: boardings, fares, revenue hours and miles side by side.

Each part is aggregated to month and route on its own input rows; the four aggregates are then
stacked and collapsed with one more aggregate, so a month and route present in any part gets one
row (null label values group together) without a chain of outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.functions.arithmetic import ratio_tenths
from headway.operators.facts import labelled_fares, labelled_visits, passenger_fares, revenue_trips
from headway.plans.jobs import job
from headway.sources.tables import TransitData

SUMMARY_GRAIN = ["month_number", "month_name", "route_short_name", "route_name"]
PARTS = {
    "total_boards": "long",
    "total_fare_counts": "long",
    "revenue_minutes": "long",
    "revenue_miles": "decimal(21,1)",
}


def _part(rows: DataFrame, name: str, value) -> DataFrame:
    agg = rows.groupBy(*SUMMARY_GRAIN).agg(value.alias(name))
    return agg.select(
        *SUMMARY_GRAIN,
        *[(F.col(p) if p == name else F.lit(None)).cast(kind).alias(p) for p, kind in PARTS.items()],
    )


def route_month_summary(data: TransitData, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per month and report route: counted boardings, passenger fares, revenue hours, revenue
    miles and fares per revenue hour (exact: fares * 60 / minutes, rounded to one decimal).
    A part with no rows is null."""
    visits = labelled_visits(data, scope).where(F.col("board_count").isNotNull())
    fares = passenger_fares(labelled_fares(data, scope), scope)
    trips = revenue_trips(data, scope)
    timed = trips.where(F.col("actual_start").isNotNull() & F.col("actual_end").isNotNull())
    advanced = trips.where(F.col("odometer_end") > F.col("odometer_start"))
    stacked = (
        _part(visits, "total_boards", F.sum("board_count").cast("long"))
        .unionByName(_part(fares, "total_fare_counts", F.sum("fare_count").cast("long")))
        .unionByName(_part(timed, "revenue_minutes", F.sum("actual_minutes").cast("long")))
        .unionByName(_part(advanced, "revenue_miles", F.sum("odometer_miles")))
    )
    summary = stacked.groupBy(*SUMMARY_GRAIN).agg(*[F.max(p).alias(p) for p in PARTS])
    return summary.select(
        *SUMMARY_GRAIN,
        "total_boards",
        "total_fare_counts",
        (F.col("revenue_minutes").cast("double") / 60.0).alias("revenue_hours"),
        F.col("revenue_miles").cast("double").alias("revenue_miles"),
        ratio_tenths(F.col("total_fare_counts") * 60, F.col("revenue_minutes")).alias(
            "fares_per_revenue_hour"
        ),
    )


route_month_summary_job = job(route_month_summary)
