"""Approximate reports: every exact column equals the exact report, and each approximate value
stays inside its stated error bound, checked against the group's own values."""

from __future__ import annotations

from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE
from headway.operators.measures import load_profile
from headway.plans import apc, operations, profiles
from headway.sources.tables import TransitData


def rank_ok(values: list, v: float) -> bool:
    """At least 49% of the values are <= v and at least 49% are >= v."""
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return n > 0 and below >= 0.49 * n and above >= 0.49 * n


def _values(c: str):
    return F.sort_array(F.collect_list(F.col(c)))


def _by_key(rows, key):
    return {tuple(r[k] for k in key): r for r in rows}


def _check(approx_rows, exact_rows, lists_rows, key, medians):
    approx, exact, lists = _by_key(approx_rows, key), _by_key(exact_rows, key), _by_key(lists_rows, key)
    assert approx.keys() == exact.keys() == lists.keys()
    assert approx
    for k, row in approx.items():
        for col in row.asDict():
            if col not in medians:
                assert row[col] == exact[k][col], (k, col)
        for col in medians:
            assert rank_ok(lists[k][col], row[col]), (k, col, row[col])


def test_apc_route_approx(spark, sf001):
    data = TransitData.load(spark, sf001)
    rows = apc._complete_counts(apc.counter_rows(data, DEFAULT_SCOPE))
    lists = rows.groupBy(*apc.ROUTE_GRAIN).agg(*load_profile(DEFAULT_SCOPE, median=_values)).collect()
    _check(
        apc.apc_route_approx(data).collect(),
        apc.apc_route(data).collect(),
        lists,
        apc.ROUTE_GRAIN,
        {"median_passenger_load"},
    )


def test_apc_route_approx_small_sketch_still_within_bound(spark, sf001):
    """A sketch much smaller than the groups must still keep the rank error bound."""
    data = TransitData.load(spark, sf001)
    rows = apc._complete_counts(apc.counter_rows(data, DEFAULT_SCOPE))
    lists = rows.groupBy(*apc.ROUTE_GRAIN).agg(*load_profile(DEFAULT_SCOPE, median=_values)).collect()
    _check(
        apc.apc_route_approx(data, accuracy=200).collect(),
        apc.apc_route(data).collect(),
        lists,
        apc.ROUTE_GRAIN,
        {"median_passenger_load"},
    )


def test_runtime_trip_approx(spark, sf001):
    data = TransitData.load(spark, sf001)
    key = ["month_number", "month_name", "day_of_week", *operations.RUNTIME_KEYS]
    lists = operations._runtime_report(
        data, DEFAULT_SCOPE, "day_of_week", _values, 5, 0.5
    ).collect()
    _check(
        operations.runtime_trip_approx(data).collect(),
        operations.runtime_trip(data).collect(),
        lists,
        key,
        {"median_actual_runtime_min", "median_runtime_delta_min"},
    )


def test_observed_service_days_approx(spark, sf001):
    data = TransitData.load(spark, sf001)
    exact = _by_key(profiles.observed_service_days(data).collect(), profiles.SEASON_GRAIN)
    approx = _by_key(profiles.observed_service_days_approx(data).collect(), profiles.SEASON_GRAIN)
    assert exact.keys() == approx.keys()
    assert exact
    for k, row in exact.items():
        c, v = row["observed_service_days"], approx[k]["observed_service_days"]
        assert v >= 1
        assert abs(v - c) <= int(0.05 * c), (k, c, v)


def test_observed_service_days_approx_small_sketch(spark, sf001):
    """With a sketch of 16 entries the estimate is no longer exact, yet the groups stay exact
    and no count falls below one."""
    data = TransitData.load(spark, sf001)
    exact = _by_key(profiles.observed_service_days(data).collect(), profiles.SEASON_GRAIN)
    approx = _by_key(
        profiles.observed_service_days_approx(data, lg_entries=4).collect(), profiles.SEASON_GRAIN
    )
    assert exact.keys() == approx.keys()
    assert all(r["observed_service_days"] >= 1 for r in approx.values())
