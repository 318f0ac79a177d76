"""Physical plans keep the properties the reports rely on at scale: fact scans read only the
needed columns and skip dates outside the window, visit reports join reference tables by
broadcast (no shuffle join of stop visits), and duplicate detection never re-reads whole visits in
its final plan."""

from __future__ import annotations

import re

import pytest

from headway.plans import apc, otp, quality
from headway.sources.tables import TransitData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]


@pytest.fixture(scope="module")
def data(spark, sf001):
    # Plan text abbreviates scan details; show them whole while these tests read them.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield TransitData.load(spark, sf001)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


VISIT_REPORTS = {
    "apc_route": apc.apc_route,
    "apc_trip": apc.apc_trip,
    "apc_stop": apc.apc_stop,
    "otp_trip": otp.otp_trip,
    "otp_service_day": otp.otp_service_day,
    "stop_event_deltas": otp.stop_event_deltas,
}


@pytest.mark.parametrize("name", sorted(VISIT_REPORTS))
def test_visit_reports_push_the_window_into_the_scan(data, name):
    plan = _plan(VISIT_REPORTS[name](data))
    (scan,) = _scans(plan, "stop_event")
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", scan).group(1)
    assert "GreaterThanOrEqual(arrive_date_key" in pushed
    assert "LessThanOrEqual(arrive_date_key" in pushed


@pytest.mark.parametrize("name", sorted(VISIT_REPORTS))
def test_visit_reports_join_reference_tables_by_broadcast(data, name):
    plan = _plan(VISIT_REPORTS[name](data))
    assert "SortMergeJoin" not in plan
    assert "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_counter_report_reads_only_needed_columns(data):
    (scan,) = _scans(_plan(apc.apc_route(data)), "stop_event")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    columns = {c.split(":")[0] for c in schema.split(",")}
    assert columns == {
        "arrive_date_key", "route_key", "pattern_key", "board_count", "alight_count",
        "passenger_load",
    }


def test_duplicate_detection_final_plan_does_not_rescan_visits(data):
    plan = _plan(quality.duplicate_stop_visits(data))
    assert _scans(plan, "stop_event") == []
