"""Labelled fact tables shared by the reports.

Each builder starts from one fact table, applies the date window and the route list through
joins to small reference tables (broadcast after a size check, so they run inside the scan stage
with no shuffle), and only then joins other facts, which shuffle on their keys. Reports filter
and aggregate these rows further; a report never re-implements a join.

Inner joins are equality joins: a null key drops the row, as does a key with no parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import REVENUE_TRIP_CODE, Scope
from headway.functions.labels import otp_band, with_day_labels
from headway.functions.time import minutes_between, seconds_between
from headway.sources.tables import TransitData

DAY_LABELS = (
    "full_date",
    "year",
    "month_number",
    "month_name",
    "day_name",
    "service_day_category",
    "season_year",
    "season_number",
    "season",
)


def _from_store(data: TransitData, name: str, scope: Scope) -> DataFrame | None:
    """Stored rows of fact ``name`` narrowed to ``scope``, when the stored copy covers it."""
    hit = data.stored_facts(name)
    if hit is None:
        return None
    frame, covered = hit
    w, c = scope.window, covered.window
    if not (c.start <= w.start and w.end <= c.end and set(scope.routes) <= set(covered.routes)):
        return None
    return frame.where(
        (F.col("full_date") >= F.lit(w.start))
        & (F.col("full_date") < F.lit(w.end))
        & F.col("route_short_name").isin(*scope.routes)
    )


def calendar_window(data: TransitData, scope: Scope, key: str) -> DataFrame:
    """Calendar days inside the scope's window with their labels, keyed by ``key``."""
    w = scope.window
    days = (
        with_day_labels(data.calendar)
        .where((F.col("full_date") >= F.lit(w.start)) & (F.col("full_date") < F.lit(w.end)))
        .select(F.col("date_key").alias(key), *DAY_LABELS)
    )
    return data.lookup("calendar", days)


def within_window(data: TransitData, scope: Scope, facts: DataFrame, key: str) -> DataFrame:
    """``facts`` joined on ``key`` to the calendar days of the scope's window, with their labels.

    The facts are first narrowed to the smallest and largest key of those days. The join alone
    gives the same rows, but the range is a filter the scan applies, so a table stored by date
    reads only the window's folders and any Parquet file skips row groups outside it.
    """
    bounds = data.date_key_range(scope.window)
    if bounds is None:
        narrowed = facts.where(F.lit(False))
    else:
        narrowed = facts.where(F.col(key).between(*bounds))
    return narrowed.join(calendar_window(data, scope, key), key)


def report_routes(data: TransitData, scope: Scope) -> DataFrame:
    """Route records whose short name is exactly one of the scope's routes."""
    routes = data.route.where(F.col("route_short_name").isin(*scope.routes)).select(
        "route_key", "route_short_name", "route_name"
    )
    return data.lookup("route", routes)


def pattern_directions(data: TransitData) -> DataFrame:
    """pattern_key -> direction name through the pattern's own direction key (inner)."""
    patterns = data.lookup(
        "trip_pattern", data.trip_pattern.select("pattern_key", "direction_key")
    )
    directions = data.lookup("direction", data.direction)
    joined = patterns.join(directions, "direction_key").select(
        "pattern_key", F.col("direction_name").alias("direction")
    )
    return data.lookup("trip_pattern", joined)


def labelled_visits(data: TransitData, scope: Scope) -> DataFrame:
    """Stop visits with calendar labels (visit's arrival date), the route table's short name and
    name, and the direction through the visit's pattern. The visit's own copied short name and
    direction key are not used."""
    stored = _from_store(data, "labelled_visits", scope)
    if stored is not None:
        return stored
    visits = data.stop_event.drop("route_short_name")
    return (
        within_window(data, scope, visits, "arrive_date_key")
        .join(report_routes(data, scope), "route_key")
        .join(pattern_directions(data), "pattern_key")
    )


STOP_FACTS_COLUMNS = (
    "stop_event_key", "full_date", "month_number", "month_name", "day_name",
    "route_short_name", "route_name", "direction", "trip_name", "stop_code", "stop_name",
    "scheduled_arrive", "actual_arrive", "scheduled_depart", "actual_depart",
    "board_count", "alight_count", "passenger_load", "wheelchair_cycles", "in_between",
)


def visit_deltas(data: TransitData, scope: Scope) -> DataFrame:
    """Stop visits with signed schedule deviations in whole seconds and their bands.

    Punctuality uses the visit's own copied route short name and direction key (not the route
    and pattern tables), so copies such as '123S' fall outside the route list.
    """
    stored = _from_store(data, "visit_deltas", scope)
    if stored is not None:
        return stored
    visits = data.stop_event.where(F.col("route_short_name").isin(*scope.routes))
    directions = data.lookup(
        "direction",
        data.direction.select("direction_key", F.col("direction_name").alias("direction")),
    )
    arrive = seconds_between(F.col("scheduled_arrive"), F.col("actual_arrive"))
    depart = seconds_between(F.col("scheduled_depart"), F.col("actual_depart"))
    return (
        within_window(data, scope, visits, "arrive_date_key")
        .join(directions, "direction_key")
        .withColumnRenamed("trip_name", "trip")
        .withColumn("arrive_delta_seconds", arrive)
        .withColumn("depart_delta_seconds", depart)
        .withColumn("arrive_band", otp_band(F.col("arrive_delta_seconds"), scope.early, scope.late))
        .withColumn("depart_band", otp_band(F.col("depart_delta_seconds"), scope.early, scope.late))
    )


DELTA_COLUMNS = (
    "stop_event_key", "full_date", "month_number", "month_name", "day_name",
    "route_short_name", "direction", "trip", "stop_code", "stop_name", "pattern_point_key",
    "scheduled_arrive", "scheduled_depart", "in_between", "arrive_delta_seconds",
    "depart_delta_seconds", "arrive_band", "depart_band",
)


def punctuality_rows(data: TransitData, scope: Scope) -> DataFrame:
    """Visits fit for punctuality: all four times present, and a real stop (in_between not 1;
    a null in_between also drops)."""
    return visit_deltas(data, scope).where(
        F.col("scheduled_arrive").isNotNull()
        & F.col("actual_arrive").isNotNull()
        & F.col("scheduled_depart").isNotNull()
        & F.col("actual_depart").isNotNull()
        & (F.col("in_between") != 1)
    )


def fare_visits(data: TransitData, scope: Scope, fares: DataFrame) -> DataFrame:
    """Stop visits between the smallest and largest visit key of ``fares``, the fare rows of the
    scope's window. The join on that key implies the range; stated as a filter, it spares the scan
    all history before and after. A stream of fares has no bounds yet and reads all visits."""
    if fares.isStreaming or data.stop_event.isStreaming:
        return data.stop_event
    low, high = data.fare_visit_range(scope.window, fares)
    return data.stop_event.where(F.col("stop_event_key").between(low, high))


def labelled_fares(data: TransitData, scope: Scope) -> DataFrame:
    """Fare rows with the fare date's labels, the operated record's route, and the visit's
    direction, trip, stop and wheelchair cycles.

    The window applies to the fare's own date (the visit's date is not filtered), and the route
    list to the completed record's route. Repeated fare rows stay.
    """
    stored = _from_store(data, "labelled_fares", scope)
    if stored is not None:
        return stored
    fares = within_window(data, scope, data.fare_event, "event_date_key")
    operated = data.completed_work.select("completed_key", "route_key").join(
        report_routes(data, scope), "route_key"
    ).drop("route_key")
    visits = (
        fare_visits(data, scope, fares).select(
            "stop_event_key", "pattern_key", "trip_name", "stop_code", "stop_name",
            "wheelchair_cycles",
        )
        .join(pattern_directions(data), "pattern_key")
        .drop("pattern_key")
    )
    return fares.join(operated, "completed_key").join(visits, "stop_event_key")


FARE_FACTS_COLUMNS = (
    "full_date", "month_number", "month_name", "day_name", "route_short_name", "route_name",
    "direction", "trip_name", "stop_code", "stop_name", "stop_event_key", "completed_key",
    "fare_type_key", "fare_count", "wheelchair_cycles",
)


def passenger_fares(fares: DataFrame, scope: Scope, require_count: bool = True) -> DataFrame:
    """Fare rows of paying passengers: fare type present and not a non-passenger type, and (by
    default) a non-null count."""
    kept = F.col("fare_type_key").isNotNull() & ~F.col("fare_type_key").isin(
        *scope.non_passenger_fare_types
    )
    if require_count:
        kept = kept & F.col("fare_count").isNotNull()
    return fares.where(kept)


def scheduled_revenue_work(data: TransitData, scope: Scope) -> DataFrame:
    """Scheduled revenue trips (block item type code 2) of the window and routes, with the
    scheduled date's labels and the route table's short name and name."""
    revenue_types = data.lookup(
        "block_item_type",
        data.block_item_type.where(F.col("block_item_type_code") == REVENUE_TRIP_CODE).select(
            "block_item_type_key"
        ),
    )
    scheduled = within_window(data, scope, data.scheduled_work, "scheduled_date_key")
    return scheduled.join(revenue_types, "block_item_type_key").join(
        report_routes(data, scope), "route_key"
    )


def revenue_trips(data: TransitData, scope: Scope) -> DataFrame:
    """Scheduled revenue trips paired with each record of them as operated.

    Date, route and trip name come from the schedule; direction is looked up twice, through the
    completed and through the scheduled pattern (null when either is missing). Minutes count
    minute boundaries crossed; odometer miles are end minus start.
    """
    stored = _from_store(data, "revenue_trips", scope)
    if stored is not None:
        return stored
    directions = pattern_directions(data)
    scheduled = (
        scheduled_revenue_work(data, scope)
        .join(
            directions.withColumnRenamed("direction", "direction_scheduled"), "pattern_key", "left"
        )
        .select(
            "work_item_key", "block_key", *DAY_LABELS, "route_short_name", "route_name", "trip_name",
            "direction_scheduled", "scheduled_start", "scheduled_end",
        )
    )
    operated = data.completed_work.join(
        directions.withColumnRenamed("direction", "direction_completed"), "pattern_key", "left"
    ).select(
        "completed_key", "work_item_key", "direction_completed", "actual_start", "actual_end",
        "odometer_start", "odometer_end",
    )
    return (
        operated.join(scheduled, "work_item_key")
        .withColumn(
            "scheduled_minutes", minutes_between(F.col("scheduled_start"), F.col("scheduled_end"))
        )
        .withColumn("actual_minutes", minutes_between(F.col("actual_start"), F.col("actual_end")))
        .withColumn("odometer_miles", F.col("odometer_end") - F.col("odometer_start"))
    )


def trip_visits(data: TransitData, trips: DataFrame) -> DataFrame:
    """Stop visits between the smallest and largest visit key of ``trips``, operated trips by ``completed_key``. Joining
    the visits' trips implies the range; stated as a filter, it spares the scan all history before and after, where
    visit keys rise with time. Finding it reads the two columns of visit_trip once more."""
    linked = data.table("visit_trip").join(trips.select("completed_key"), "completed_key", "left_semi")
    low, high = linked.agg(F.min("stop_event_key"), F.max("stop_event_key")).first()
    return data.stop_event.where(F.lit(False) if low is None else F.col("stop_event_key").between(low, high))


TRIP_FACTS_COLUMNS = (
    "completed_key", "work_item_key", "full_date", "month_number", "month_name", "day_name",
    "route_short_name", "route_name", "trip_name", "direction_completed", "direction_scheduled",
    "scheduled_start", "scheduled_end", "actual_start", "actual_end", "scheduled_minutes",
    "actual_minutes", "odometer_start", "odometer_end", "odometer_miles",
)


# Fact builders a batch run may materialize once and share across reports.
SHARED_FACTS = {
    "labelled_visits": labelled_visits,
    "visit_deltas": visit_deltas,
    "labelled_fares": labelled_fares,
    "revenue_trips": revenue_trips,
}
