"""Run every batch report of the library over one set of inputs, as one scheduled batch.

The two facts that need shuffle joins of large tables (fare rows with their operated trip and
stop visit; scheduled trips with their operated records) are built once for a window covering
every report, written as tables beside the outputs, and served from there to each report, so
the batch pays for those joins once. The write also cuts the lineage, so a lost executor costs a
re-read of the written table rather than a replay of the joins. So is the list of repeated stop
visits, which needs two scans of all visits and which several reports leave out. Facts over stop visits alone are
joins to broadcast reference tables that run inside the scan, and are not copied.

Each report is written to its own folder under the output root as a new complete version
(``headway.sources.store``), so a rerun replaces the previous outputs for every reader and a
stopped run leaves none half-written. Reports run a few at a time on one session, so small
reports fill the cluster while large ones shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from headway.config import MULTI_YEAR_WINDOW, REPORT_YEAR, SEASONAL_WINDOW, Scope
from headway.operators.facts import SHARED_FACTS
from headway.plans import (
    accessibility, apc, delays, drift, fares, forecast, loads, operations, otp, profiles, quality, reachability, service, summary, transfers,
)
from headway.sources.store import job_dir, latest, publish
from headway.sources.tables import TransitData

# Every batch report, by name, as a function of the tables alone (default parameters).
BATCH_REPORTS: dict[str, Callable[[TransitData], DataFrame]] = {
    "stop_facts": apc.stop_facts,
    "apc_route": apc.apc_route,
    "apc_trip": apc.apc_trip,
    "apc_stop": apc.apc_stop,
    "apc_stop_load": apc.apc_stop_load,
    "apc_route_by_year": apc.apc_route_by_year,
    "apc_route_approx": apc.apc_route_approx,
    "busiest_stops": apc.busiest_stops,
    "fare_facts": fares.fare_facts,
    "fare_mix_trip": fares.fare_mix_trip,
    "fare_mix_stop": fares.fare_mix_stop,
    "fare_mix_route": fares.fare_mix_route,
    "apc_vs_fare_trip": fares.apc_vs_fare_trip,
    "apc_vs_fare_stop": fares.apc_vs_fare_stop,
    "apc_vs_fare_route": fares.apc_vs_fare_route,
    "max_fare_per_trip": fares.max_fare_per_trip,
    "ridership_trend": fares.ridership_trend,
    "trip_facts": operations.trip_facts,
    "runtime_trip": operations.runtime_trip,
    "runtime_service_day": operations.runtime_service_day,
    "runtime_trip_approx": operations.runtime_trip_approx,
    "runtime_rejects": operations.runtime_rejects,
    "revenue_hours": operations.revenue_hours,
    "revenue_miles": operations.revenue_miles,
    "revenue_hours_preview": operations.revenue_hours_preview,
    "revenue_miles_preview": operations.revenue_miles_preview,
    "mileage_rejects": operations.mileage_rejects,
    "missed_trips": operations.missed_trips,
    "service_day_calendar": operations.service_day_calendar,
    "stop_event_deltas": otp.stop_event_deltas,
    "otp_trip": otp.otp_trip,
    "otp_stop": otp.otp_stop,
    "otp_service_day": otp.otp_service_day,
    "otp_route": otp.otp_route,
    "otp_service_day_by_year": otp.otp_service_day_by_year,
    "route_profile_monthly": profiles.route_profile_monthly,
    "route_profile_monthly_by_year": profiles.route_profile_monthly_by_year,
    "daily_fares": profiles.daily_fares,
    "observed_service_days": profiles.observed_service_days,
    "observed_service_days_approx": profiles.observed_service_days_approx,
    "average_daily_boardings": profiles.average_daily_boardings,
    "route_profile_seasonal": profiles.route_profile_seasonal,
    "accessibility_stop": accessibility.accessibility_stop,
    "accessibility_trip": accessibility.accessibility_trip,
    "accessibility_route": accessibility.accessibility_route,
    "accessibility_stop_month": accessibility.accessibility_stop_month,
    "accessibility_stop_per_event": accessibility.accessibility_stop_per_event,
    "dwell_time_stop": service.dwell_time_stop,
    "headway_regularity": service.headway_regularity,
    "segment_runtimes": service.segment_runtimes,
    "load_factor_peak": lambda data: loads.load_factor_peak(loads.trip_loads(data)),
    "estimated_boardings": loads.estimated_boardings,
    "missed_connections": transfers.missed_connections,
    "passenger_flows": transfers.passenger_flows,
    "stop_reachability": reachability.stop_reachability,
    "delay_propagation": delays.delay_propagation,
    "counter_drift": drift.counter_drift,
    "ridership_forecast": forecast.ridership_forecast,
    "ridership_totals": apc.ridership_totals,
    "peak_vehicles": operations.peak_vehicles,
    "route_month_summary": summary.route_month_summary,
    "table_validation": quality.table_validation,
    "null_profile": quality.null_profile,
    "orphan_references": quality.orphan_references,
    "duplicate_stop_visits": quality.duplicate_stop_visits,
    "stop_event_dedup": quality.stop_event_dedup,
    "fare_event_dedup": quality.fare_event_dedup,
    "label_mismatches": quality.label_mismatches,
}

# Facts worth writing once: both need shuffle joins of large tables.
WRITTEN_FACTS: tuple[str, ...] = ("labelled_fares", "revenue_trips")

# A window covering every report's default window.
BUNDLE_SCOPE = Scope(window=MULTI_YEAR_WINDOW.union(SEASONAL_WINDOW).union(REPORT_YEAR))

BUNDLE_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType(), False),
        T.StructField("output_path", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def share_facts(data: TransitData, folder: str, scope: Scope = BUNDLE_SCOPE) -> TransitData:
    """``data`` serving the written facts, built for ``scope``, and the repeated stop visits from
    tables under ``folder``."""
    shared = data
    for name in WRITTEN_FACTS:
        path = f"{folder}/{name}"
        publish(SHARED_FACTS[name](data, scope), path)
        shared = shared.with_stored_facts(name, latest(data.spark, path), scope)
    path = f"{folder}/duplicate_stop_visits"
    publish(quality.duplicate_stop_visits(data), path)
    return shared.with_stored_facts("duplicate_stop_visits", latest(data.spark, path), None)


def report_bundle(
    data: TransitData,
    output_root: str,
    reports: dict[str, Callable[[TransitData], DataFrame]] | None = None,
    parallel_reports: int = 4,
) -> DataFrame:
    """Write each report to ``output_root/<report name>``; returns one row per report with the
    version folder written and its row count."""
    chosen = BATCH_REPORTS if reports is None else reports
    shared = share_facts(data, f"{output_root.rstrip('/')}/_shared_facts")
    spark = data.spark

    def write(item: tuple[str, Callable[[TransitData], DataFrame]]) -> tuple[str, str, int]:
        name, report = item
        folder = publish(report(shared), f"{output_root.rstrip('/')}/{name}")
        return name, folder, spark.read.parquet(folder).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        written = list(pool.map(write, sorted(chosen.items())))
    return spark.createDataFrame(written, BUNDLE_SCHEMA)


def report_bundle_job(spark: SparkSession, root: str) -> DataFrame:
    """Every report over the tables under ``root``, written to the session's work folder."""
    return report_bundle(TransitData.load(spark, root), job_dir(spark, "report_bundle", root))
