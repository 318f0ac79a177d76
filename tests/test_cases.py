"""Hand-worked report cases on tiny tables: each input is small enough to work out the expected
rows by hand, so a misreading shared by a report and its SQL statement still shows up."""

from __future__ import annotations

import datetime as dt

from headway.config import Scope
from headway.plans import accessibility, operations, otp, profiles
from headway.sources.tables import TransitData
from tests.tiny import completed, date_key, scheduled, tiny_data, visit

TUESDAY = dt.date(2026, 5, 5)
MAY_WEEKDAYS = [dt.date(2026, 5, d) for d in (5, 6, 7, 8)]


def test_running_time_rules(spark):
    """Scheduled and actual minutes of (8, 5), (8, 6), (40, 20), (40, 21): an actual time must
    exceed five minutes and half the scheduled time, so the first and third trips drop."""
    cases = [("0800", 8, 5), ("0900", 8, 6), ("1000", 40, 20), ("1100", 40, 21)]
    data = tiny_data(
        spark,
        scheduled_work=[scheduled(i, TUESDAY, t, t, s) for i, (t, s, _) in enumerate(cases)],
        completed_work=[completed(i, i, TUESDAY, t, a) for i, (t, _, a) in enumerate(cases)],
    )
    kept = {r["trip_name"]: r for r in operations.runtime_trip(data).collect()}
    assert set(kept) == {"0900", "1100"}
    assert kept["1100"]["average_runtime_delta_min"] == -19
    assert kept["0900"]["scheduled_trip_start_time"] == "09:00:00"


def test_revenue_hours(spark):
    """Trips of 30 and 60 minutes give 1.5 hours over 2 trips."""
    data = tiny_data(
        spark,
        scheduled_work=[scheduled(i, TUESDAY, f"0{i + 7}00", f"0{i + 7}00", 30) for i in range(2)],
        completed_work=[
            completed(0, 0, TUESDAY, "0700", 30),
            completed(1, 1, TUESDAY, "0800", 60),
        ],
    )
    (hours,) = operations.revenue_hours(data).collect()
    assert (hours["revenue_hours"], hours["trip_count"]) == (1.5, 2)


def test_revenue_miles(spark):
    """Odometers 100.0 to 112.5, 50.0 to 50.0 and 60.0 to 55.0 give 12.5 miles over the one
    trip whose odometer advanced."""
    data = tiny_data(
        spark,
        scheduled_work=[scheduled(i, TUESDAY, f"0{i + 7}00", f"0{i + 7}00", 30) for i in range(3)],
        completed_work=[
            completed(0, 0, TUESDAY, "0700", 30, (100.0, 112.5)),
            completed(1, 1, TUESDAY, "0800", 30, (50.0, 50.0)),
            completed(2, 2, TUESDAY, "0900", 30, (60.0, 55.0)),
        ],
    )
    (distance,) = operations.revenue_miles(data).collect()
    assert (distance["revenue_miles"], distance["trip_count"]) == (12.5, 1)


def test_average_daily_boardings(spark):
    """Fares of 10 and 5 on two dates of a trip seen running on four dates: 15 fares over 2
    fare days, 3.8 per observed day."""
    visits = [visit(k, d, "0800", 1) for k, d in enumerate(MAY_WEEKDAYS, start=1)]
    fare_rows = [
        (date_key(MAY_WEEKDAYS[0]), 1, 1, 1, 10),
        (date_key(MAY_WEEKDAYS[1]), 1, 2, 1, 5),
    ]
    data = tiny_data(
        spark,
        stop_event=visits,
        fare_event=fare_rows,
        completed_work=[completed(1, 1, TUESDAY, "0800", 30)],
    )
    (row,) = profiles.average_daily_boardings(data).collect()
    assert (row["season"], row["service_day_category"], row["trip"]) == (
        "Spring", "Weekday", "0800"
    )
    assert (row["total_fare_counts"], row["fare_service_days"]) == (15, 2)
    assert row["average_daily_boardings"] == 3.8


def test_wheelchairs_count_per_fare_row_and_per_visit(spark):
    """Stop A: one lift cycle and three fare rows, one of them 2 bicycles. Stop B: one cycle and
    no fares. The fare-based report repeats A's cycle on each fare row (2 bikes, 3 wheelchairs,
    5 in all) and has no row for B; the per-visit report counts each cycle once (A 2, 1, 3 and
    B 0, 1, 1)."""
    a, b = ("S1", "First Street"), ("S2", "Second Street")
    visits = [
        visit(1, TUESDAY, "0800", 1, stop=a, wheelchair=1),
        visit(2, TUESDAY, "0800", 1, stop=b, point=1001, wheelchair=1),
    ]
    fare_rows = [
        (date_key(TUESDAY), 1, 1, 1, 1),
        (date_key(TUESDAY), 1, 1, 4, 1),
        (date_key(TUESDAY), 1, 1, 11, 2),
    ]
    data = tiny_data(
        spark,
        stop_event=visits,
        fare_event=fare_rows,
        completed_work=[completed(1, 1, TUESDAY, "0800", 30)],
    )
    counts = ["bike_count", "wheelchair_count", "total_bike_and_wheelchair_count"]
    fare_based = {r["stop_code"]: tuple(r[c] for c in counts) for r in
                  accessibility.accessibility_stop(data).collect()}
    assert fare_based == {"S1": (2, 3, 5)}
    per_visit = {r["stop_code"]: tuple(r[c] for c in counts) for r in
                 accessibility.accessibility_stop_per_event(data).collect()}
    assert per_visit == {"S1": (2, 1, 3), "S2": (0, 1, 1)}


def test_no_departures(spark):
    """Valid arrivals with every departure null: departure counts 0 and departure shares null."""
    data = tiny_data(
        spark,
        stop_event=[visit(k, d, "0800", 1, departs=False) for k, d in enumerate(MAY_WEEKDAYS, 1)],
    )
    (row,) = profiles.route_profile_seasonal(data).collect()
    assert row["total_arrival_events"] == 4
    assert row["on_time_arrivals"] == 4
    assert (row["total_departure_events"], row["on_time_departures"]) == (0, 0)
    assert row["pct_departure_on_time"] is None


def test_punctuality_limits_are_arguments(spark, sf0001):
    """With no visit early nor late every share on time is 100."""
    data = TransitData.load(spark, sf0001)
    wide = otp.otp_route(data, Scope(early=-(10**7), late=10**7))
    assert wide.where("on_time_arrivals <> total_stop_events").count() == 0
    assert otp.otp_route(data).where("early_arrivals + late_arrivals > 0").count() > 0
