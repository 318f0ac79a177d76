"""Hand-worked cases of transfers, rider flows, reachable stops, late runs, stored loads, clean visits and live trips,
on tiny tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from headway.config import DateWindow, Scope
from headway.plans import apc, delays, drift, load_store, operations, reachability, timetable, transfers, visits
from headway.plans.quality import stop_event_dedup
from headway.sources.schemas import EXTRA_TABLES, TABLES
from headway.sources.store import latest
from headway.streaming import fare_match, trips
from tests.tiny import at, completed, date_key, scheduled, tiny_data

DAY = dt.date(2026, 3, 2)
ROUTES = {"route": [(1, "10", "Harbor"), (2, "20", "Hill")], "trip_pattern": [(100, 1, 1, "10 in"), (101, 1, 2, "10 out"), (200, 2, 1, "20 in")]}
STOPS = [(1, "S1", "First Transit Center"), (2, "S2", "Second Street"), (3, "S3", "Third Street"), (4, "S4", "Fourth Street")]


def call(key, pattern, stop, planned, late=0, boards=1, alights=0, load=5, point=1000, day=DAY, actual=True):
    """A visit that is scheduled to arrive and depart at ``planned`` and does both ``late`` seconds later."""
    time = at(day, planned) if isinstance(planned, str) else planned
    real = time + dt.timedelta(seconds=late) if actual else None
    route = pattern // 100
    return (key, date_key(time.date()), route, str(route * 10), pattern, 1, point, "T", stop, stop, time, real, time, real, boards, alights, load, 0, 0)


def with_extra(spark, data, **rows):
    frames = {name: spark.createDataFrame(rows.get(name, []), EXTRA_TABLES[name]) for name in ("stop", "visit_trip", "trip_vehicle")}
    return data.replace(**frames)


def test_transfers(spark):
    midnight = dt.datetime(2026, 3, 3)
    rows = [
        call(1, 100, "S1", "0800", late=100),                # waits for 2 (2 minutes), which leaves 20 seconds after it came
        call(2, 200, "S1", "0802"),
        call(3, 200, "S1", "0803"),                          # a later bus of the same route and direction
        call(4, 101, "S1", "0804"),                          # no transfer to a route from itself
        call(5, 100, "S2", midnight - dt.timedelta(minutes=5)),
        call(6, 200, "S2", midnight + dt.timedelta(minutes=25)),  # half an hour later, on the next date: just in time
        call(7, 100, "S3", "0900"),
        call(8, 200, "S3", "0931"),                          # a minute too long
    ]
    data = with_extra(spark, tiny_data(spark, stop_event=rows, **ROUTES), stop=STOPS)
    found = {(r["stop_code"], r["from_route"], r["to_route"], r["connections"], r["missed"], r["pct_missed"]) for r in transfers.missed_connections(data).collect()}
    assert found == {("S1", "10", "20", 1, 1, 100.0), ("S1", "20", "10", 1, 0, 0.0), ("S2", "10", "20", 1, 0, 0.0)}


def test_riders_leave_in_equal_shares(spark):
    points = [(k, 100, i, f"S{i}", True) for i, k in enumerate((1000, 1001, 1002), 1)]
    counts = [(6, 0), (4, 3), (0, 7)]
    rows = [call(i, 100, f"S{i}", "0800", boards=b, alights=a, point=999 + i) for i, (b, a) in enumerate(counts, 1)]
    rows.append(call(9, 100, "S9", "0800", boards=50, point=4000))  # not a point of its pattern
    flows = transfers.passenger_flows(tiny_data(spark, stop_event=rows, pattern_point=points, **ROUTES)).collect()
    assert {(r["from_stop_code"], r["to_stop_code"], round(r["riders"], 9)) for r in flows} == {("S1", "S2", 3), ("S1", "S3", 3), ("S2", "S3", 4)}


def test_late_runs(spark):
    trips_of_day = [scheduled(i, DAY, f"{6 + i:02d}00", f"{6 + i:02d}00", 30) for i in range(1, 5)]
    lates = [400, 900, 100, 500]
    done = []
    for i, late in enumerate(lates, 1):
        row = list(completed(i, i, DAY, f"{6 + i:02d}00", 30))
        row[5] += dt.timedelta(seconds=late)
        done.append(tuple(row))
    done.append((9, *done[2][1:5], done[2][5] + dt.timedelta(hours=1), *done[2][6:]))  # a second record of the third trip
    runs = delays.delay_propagation(tiny_data(spark, scheduled_work=trips_of_day, completed_work=done)).collect()
    assert {(r[2], *r[4:]) for r in runs} == {(1, 2, 400, 900, True), (4, 1, 500, 500, False)}


def test_reachable_stops(spark):
    rows = [
        call(1, 100, "S1", "0805"), call(2, 100, "S2", "0820"), call(3, 100, "S3", "0850"),  # one trip all the way
        call(4, 200, "S2", "0820"), call(5, 200, "S3", "0830"), call(6, 200, "S4", "0900"),  # a faster one from S2
        call(7, 101, "S3", "0830"), call(8, 101, "S4", "0901"),                              # a minute over the hour
        call(9, 101, "S1", "0759"), call(10, 101, "S4", "0810"),                             # left before the start
    ]
    linked = [(k, 1 if k < 4 else 2 if k < 7 else 3 if k < 9 else 4) for k in range(1, 11)]
    data = with_extra(spark, tiny_data(spark, stop_event=rows, **ROUTES), stop=STOPS, visit_trip=linked)
    found = reachability.stop_reachability(data).collect()
    assert {tuple(r) for r in found} == {
        (DAY, "S1", "S2", at(DAY, "0820"), 1), (DAY, "S1", "S3", at(DAY, "0830"), 2), (DAY, "S1", "S4", at(DAY, "0900"), 2)
    }
    other = reachability.stop_reachability(data, start=dt.time(8, 25), limit=dt.timedelta(minutes=40), origins=["S3"]).collect()
    assert {tuple(r) for r in other} == {(DAY, "S3", "S4", at(DAY, "0900"), 1)}


def test_stored_loads_are_replaced_by_date(spark, scratch):
    rows = [call(i, 100, "S1", "0800", load=i, day=DAY + dt.timedelta(days=i % 3)) for i in range(300)]
    load_store.store_loads(tiny_data(spark, stop_event=rows), scratch)
    week = DateWindow(DAY, DAY + dt.timedelta(days=7))
    before = load_store.load_percentiles(load_store.stored_loads(spark, scratch), "week", week).collect()
    assert [tuple(r)[:5] for r in before] == [("week", "10", "Inbound", 300, 299)]
    assert 144 <= before[0]["p50_load"] <= 155 and 279 <= before[0]["p95_load"] <= 291
    # The second day again, with one visit; the third has none any more.
    later = tiny_data(spark, stop_event=[call(1, 100, "S1", "0800", load=1000, day=DAY + dt.timedelta(days=1))])
    load_store.store_loads(later, scratch, Scope(window=DateWindow(DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=3))))
    after = load_store.load_percentiles(load_store.stored_loads(spark, scratch)).collect()
    assert {(r["period"], r["observation_count"], r["maximum_load"]) for r in after} == {("2026-03", 101, 1000), ("2026", 101, 1000)}


def test_clean_and_quarantined_visits_are_all_visits(spark, scratch):
    rows = [call(1, 100, "wrong", "0800"), call(2, 100, "wrong", "0800"), call(3, 100, "S1", "0900", point=77), call(4, 900, "S1", "0900")]
    data = with_extra(spark, tiny_data(spark, stop_event=rows), stop=STOPS, visit_trip=[(1, 50)])
    for _ in range(2):  # a rerun replaces both tables
        clean = visits.clean_stop_visits(data, scratch)
    aside = latest(spark, f"{scratch}/quarantine")
    assert [(r["stop_event_key"], r["completed_key"], r["stop_code"], r["stop_name"]) for r in clean.collect()] == [(1, 50, "S1", "First Transit Center")]
    assert {(r["stop_event_key"], r["reason"]) for r in aside.collect()} == {(3, "pattern_point_key"), (4, "route_key")}
    assert clean.count() + aside.count() == stop_event_dedup(data).count()


@pytest.mark.parametrize("truncated, expected", [(True, 3), (False, 3.5)])
def test_true_means_on_request(spark, truncated, expected):
    data = tiny_data(spark, stop_event=[call(1, 100, "S1", "0800", load=3, boards=3), call(2, 100, "S1", "0900", load=4, boards=4)])
    scope = Scope(integer_avg=truncated)
    assert apc.apc_route(data, scope).first()["average_passenger_load"] == expected
    assert apc.apc_stop(data, scope).first()["average_boards"] == expected


def test_live_trips_with_late_visits_and_a_restart(spark, scratch):
    points = [(1000, 100, 1, "S1", True), (1001, 100, 2, "S2", True)]
    linked = [(k, k // 10) for k in (10, 11, 20, 21, 30)]
    data = with_extra(spark, tiny_data(spark, pattern_point=points), visit_trip=linked)

    def arrive(*rows):
        spark.createDataFrame(list(rows), TABLES["stop_event"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        status = trips.live_trip_status(data, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state")
        alerts = latest(spark, f"{scratch}/out/alerts")
        return {r["completed_key"]: (r["stop_code"], r["delay_seconds"], r["status"]) for r in status.collect()}, sorted(r["completed_key"] for r in alerts.collect())

    first = arrive(call(10, 100, "S1", "0800", late=30), call(20, 100, "S1", "0810"), call(99, 100, "S1", "1200"))
    assert first == ({1: ("S1", 30, "running"), 2: ("S1", 0, "running")}, [])
    # Another trip moves on: the first two fall silent without a visit of their own.
    second = arrive(call(30, 100, "S1", "0830"))
    assert second == ({1: ("S1", 30, "silent"), 2: ("S1", 0, "silent"), 3: ("S1", 0, "running")}, [1, 2])
    # Late visits: the first trip had reached its end; an older visit of the second changes nothing.
    third = arrive(call(11, 100, "S2", "0805", late=60, point=1001), call(21, 100, "S1", "0809"))
    assert third == ({1: ("S2", 60, "finished"), 2: ("S1", 0, "silent"), 3: ("S1", 0, "running")}, [1, 2])


def test_steady_periods_are_the_best_split():
    rng = random.Random(5)
    for _ in range(20):
        boards = np.array([rng.randint(1, 60) for _ in range(9)])
        fares = np.array([round(b * (0.5 if i < 5 else 0.9)) + rng.randint(0, 3) for i, b in enumerate(boards)])

        def cost(periods, penalty=2.0):
            total = 0.0
            for first, last in periods:
                b, f = boards[first : last + 1], fares[first : last + 1]
                total += penalty + (b * (f / b - f.sum() / b.sum()) ** 2).sum()
            return total

        cuts = [c for n in range(9) for c in combinations(range(1, 9), n)]
        splits = [list(zip((0, *c), (x - 1 for x in (*c, 9)))) for c in cuts]
        assert cost(drift.steady_periods(boards, fares, 2.0)) == pytest.approx(min(map(cost, splits)))


def test_a_planted_drift_is_dated(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(20)]
    rows = [call(i, 100, "S1", "0800", boards=100, day=day) for i, day in enumerate(days)] + [call(99, 200, "S1", "0800", boards=9, day=days[0])]
    # From the 11th day on the fare box misses every second rider; bicycles (type 11) are no passengers.
    paid = [(date_key(day), 1, i, fare, 90 if i < 10 else 45) for i, day in enumerate(days) for fare in (1, 11)]
    found = drift.counter_drift(tiny_data(spark, stop_event=rows, fare_event=paid, **ROUTES), penalty=2.0).collect()
    assert {tuple(r) for r in found} == {
        ("10", days[0], days[9], 10, 1000, 900, 0.9), ("10", days[10], days[19], 10, 1000, 450, 0.45), ("20", days[0], days[0], 1, 9, 0, 0.0)
    }


def test_a_bus_that_returns_needs_no_second_one(spark):
    work = [scheduled(1, DAY, "a", "0800", 60), scheduled(2, DAY, "b", "0900", 30), scheduled(3, DAY, "c", "0915", 30), scheduled(4, DAY, "d", "0800", 0)]
    work = [(*w[:4], block, *w[5:]) for w, block in zip(work, (7, 8, 7, 9))]
    done = [completed(1, 1, DAY, "0800", 60), completed(2, 2, DAY, "0901", 30)]
    (row,) = operations.peak_vehicles(tiny_data(spark, scheduled_work=work, completed_work=done)).collect()
    assert tuple(row) == (DAY, 2, at(DAY, "0900"), 1, at(DAY, "0800"))


def test_totals_equal_the_finer_report(spark):
    rows = [call(i, 100 + 100 * (i % 2), "S1", "0800", boards=i) for i in range(5)]
    rows.append((*rows[0][:7], None, *rows[0][8:]))  # a trip without a name is no total
    totals = apc.ridership_totals(tiny_data(spark, stop_event=rows, **ROUTES))
    found = sorted((r["level"], r["total_boards"]) for r in totals.collect())
    assert found == [("all", 10), ("direction", 4), ("direction", 6), ("month", 10), ("route", 4), ("route", 6), ("trip", 0), ("trip", 4), ("trip", 6)]


def test_fares_meet_visits_of_either_order(spark, scratch):
    data = with_extra(spark, tiny_data(spark), visit_trip=[(1, 10), (2, 20), (3, None)])

    def arrive(rows, paid):
        for name, new in (("stop_event", rows), ("fare_event", paid)):
            spark.createDataFrame(new, TABLES[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        found = fare_match.fare_visit_stream(data, f"{scratch}/stop_event", f"{scratch}/fare_event", f"{scratch}/out", f"{scratch}/state")
        return {tuple(r) for r in found.collect()}, sorted(tuple(r) for r in latest(spark, f"{scratch}/out/set_aside").collect())

    early, bicycles, lost = (20260302, 77, 2, 1, 6), (20260302, 77, 1, 11, 9), (20260302, 77, 404, 1, 2)
    first = arrive([call(1, 100, "S1", "0800", boards=12), call(3, 100, "S1", "0800")], [early, early, bicycles, lost])
    assert first == ({(10, 12, 0, "fare box")}, [early, early, lost])
    # The visit of the early fares comes, without a count, and a fare of the first visit.
    second = arrive([call(2, 100, "S1", "0800", boards=None)], [(20260302, 77, 1, 1, 3), lost])
    assert second == ({(10, 12, 3, None), (20, None, 12, "counter")}, [lost, lost])


def test_timetable_feed(spark, tmp_path):
    evening = dt.datetime(2026, 3, 2, 23, 50)
    plan = [scheduled(1, DAY, "T1", "0800", 30), scheduled(2, DAY, "T2", "2350", 30), (3, date_key(DAY), 1, 101, 7, 1, "T, \"3\"", at(DAY, "0900"), None)]
    rows = [call(1, 100, "S1", "0801", point=1000), call(2, 100, "S2", "0820", point=1001)]
    rows += [call(3, 100, "S1", evening + dt.timedelta(minutes=5), point=1000), call(4, 100, "S1", evening + dt.timedelta(minutes=1, seconds=0.7), point=1000)]
    points = [(1000, 100, 4, "S1", True), (1001, 100, 9, "S2", None), (1002, 100, 9, "S3", False)]
    data = tiny_data(spark, stop_event=rows, scheduled_work=plan, completed_work=[completed(11, 1, DAY, "0800", 30), completed(12, 2, DAY, "2350", 30)], pattern_point=points)
    data = with_extra(spark, data, visit_trip=[(1, 11), (2, 11), (3, 12), (4, 12)])
    found = {tuple(r)[1:] for r in timetable.timetable_feed(data, str(tmp_path)).collect()}
    assert found == {
        (1, 1, "S1", "08:01:00", "08:01:00", 1), (1, 2, "S2", "08:20:00", "08:20:00", 0), (1, 3, "S3", None, None, 0),
        (2, 1, "S1", "23:51:00", "23:51:00", 1), (2, 2, "S2", "24:10:00", "24:10:00", 0), (2, 3, "S3", None, None, 0),
    }
    feed = {name: [tuple(r) for r in spark.read.csv(f"{tmp_path}/feed/*/{name}", header=True, escape='"').collect()] for name in ("routes", "trips", "calendar_dates", "problems", "stop_times")}
    assert feed["routes"] == [("10", "10", "Harbor – Uptown", "3")] and feed["calendar_dates"] == [("20260302", "20260302", "1")]
    assert ("10", "20260302", "3", 'T, "3"') in feed["trips"] and len(feed["trips"]) == 3 and len(feed["stop_times"]) == 6
    assert set(feed["problems"]) == {("1", "missing times"), ("2", "missing times"), ("3", "no stops")}
    times = spark.createDataFrame([(5, 1, "08:00:00", "08:01:00"), (5, 2, "08:00:30", None), (6, 2, "24:00:00", "24:00:00"), (6, 1, "23:00:00", "23:00:00")], "trip_id long, stop_sequence int, arrival_time string, departure_time string")
    problems = timetable.timetable_problems(times, times)
    assert {tuple(r) for r in problems.collect()} == {(5, "missing times"), (5, "times running backwards")}
