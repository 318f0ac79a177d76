"""Invariants between reports and of the plans.

Band counts add up to their totals; finer reports roll up to coarser ones; results do not depend
on the number of shuffle partitions or the session time zone; and no report plan evaluates Python,
forms a cartesian product, or uses a window where rows do not depend on neighbouring ones.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from headway.plans import apc, operations, otp
from headway.plans.bundle import BATCH_REPORTS
from headway.sources.tables import TransitData


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def data(spark, sf001):
    return TransitData.load(spark, sf001)


def test_bands_add_up_to_totals(data):
    report = otp.otp_service_day(data)
    arrivals = F.col("early_arrivals") + F.col("on_time_arrivals") + F.col("late_arrivals")
    departures = (
        F.col("early_departures") + F.col("on_time_departures") + F.col("late_departures")
    )
    assert report.count() > 0
    assert report.where(arrivals != F.col("total_stop_events")).count() == 0
    assert report.where(departures != F.col("total_stop_events")).count() == 0


def _roll_up(fine, coarse, measures, grain=None):
    grain = grain or [c for c in coarse.columns if c not in measures]
    summed = fine.groupBy(*grain).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    return _multiset(summed.select(*grain, *measures)), _multiset(coarse.select(*grain, *measures))


def test_trip_counts_roll_up_to_routes(data):
    measures = ["total_boards", "total_alights", "observation_count"]
    got, expected = _roll_up(apc.apc_trip(data), apc.apc_route(data), measures, apc.ROUTE_GRAIN)
    assert got == expected


@pytest.mark.parametrize("name", ["apc_route", "otp_service_day", "runtime_trip"])
def test_results_do_not_depend_on_partition_count(spark, data, name):
    report = BATCH_REPORTS[name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _multiset(report(data))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _multiset(report(data))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


@pytest.mark.parametrize(
    "report", [otp.stop_event_deltas, operations.runtime_trip, operations.revenue_hours]
)
def test_results_do_not_depend_on_session_time_zone(spark, data, report):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _multiset(report(data))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        far = _multiset(report(data))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far


# Reports whose rows depend on neighbouring ones: a top-k per route, gaps between trips, stretches between time points,
# runs of late trips, and buses that are out at one time.
WINDOWED = {"busiest_stops", "headway_regularity", "segment_runtimes", "delay_propagation", "peak_vehicles"}


@pytest.mark.parametrize("name", sorted(BATCH_REPORTS))
def test_plans_stay_in_the_jvm_without_products(data, name):
    plan = BATCH_REPORTS[name](data)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    if name not in WINDOWED:
        assert "Window" not in plan
