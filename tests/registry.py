"""Reports under test, by name, as jobs of (spark, folder of tables)."""

from __future__ import annotations

from headway.plans import (
    accessibility, apc, delays, loads, operations, otp, profiles, quality, service, summary, timetable, transfers,
    visits,
)
from headway.sources import ingest
from headway.streaming import fare_match, trips

ORACLE_REPORTS = {
    "stop_facts": apc.stop_facts_job,
    "apc_route": apc.apc_route_job,
    "apc_trip": apc.apc_trip_job,
    "apc_stop": apc.apc_stop_job,
    "apc_stop_load": apc.apc_stop_load_job,
    "apc_route_by_year": apc.apc_route_by_year_job,
    "busiest_stops": apc.busiest_stops_job,
    "trip_facts": operations.trip_facts_job,
    "runtime_trip": operations.runtime_trip_job,
    "runtime_service_day": operations.runtime_service_day_job,
    "runtime_rejects": operations.runtime_rejects_job,
    "revenue_hours": operations.revenue_hours_job,
    "revenue_miles": operations.revenue_miles_job,
    "revenue_hours_preview": operations.revenue_hours_preview_job,
    "revenue_miles_preview": operations.revenue_miles_preview_job,
    "mileage_rejects": operations.mileage_rejects_job,
    "missed_trips": operations.missed_trips_job,
    "service_day_calendar": operations.service_day_calendar_job,
    "route_profile_monthly": profiles.route_profile_monthly_job,
    "route_profile_monthly_by_year": profiles.route_profile_monthly_by_year_job,
    "daily_fares": profiles.daily_fares_job,
    "observed_service_days": profiles.observed_service_days_job,
    "average_daily_boardings": profiles.average_daily_boardings_job,
    "route_profile_seasonal": profiles.route_profile_seasonal_job,
    "accessibility_stop": accessibility.accessibility_stop_job,
    "accessibility_trip": accessibility.accessibility_trip_job,
    "accessibility_route": accessibility.accessibility_route_job,
    "accessibility_stop_month": accessibility.accessibility_stop_month_job,
    "accessibility_stop_per_event": accessibility.accessibility_stop_per_event_job,
    "dwell_time_stop": service.dwell_time_stop_job,
    "headway_regularity": service.headway_regularity_job,
    "segment_runtimes": service.segment_runtimes_job,
    "load_factor_peak": loads.load_factor_peak_job,
    "estimated_boardings": loads.estimated_boardings_job,
    "missed_connections": transfers.missed_connections_job,
    "passenger_flows": transfers.passenger_flows_job,
    "delay_propagation": delays.delay_propagation_job,
    "timetable_feed": timetable.timetable_feed_job,
    "clean_stop_visits": visits.clean_stop_visits_job,
    "live_trip_status": trips.live_trip_status_job,
    "ridership_totals": apc.ridership_totals_job,
    "peak_vehicles": operations.peak_vehicles_job,
    "fare_visit_stream": fare_match.fare_visit_stream_job,
    "route_month_summary": summary.route_month_summary_job,
    "stop_event_deltas": otp.stop_event_deltas_job,
    "otp_trip": otp.otp_trip_job,
    "otp_stop": otp.otp_stop_job,
    "otp_service_day": otp.otp_service_day_job,
    "otp_route": otp.otp_route_job,
    "otp_service_day_by_year": otp.otp_service_day_by_year_job,
    "table_validation": quality.table_validation_job,
    "null_profile": quality.null_profile_job,
    "orphan_references": quality.orphan_references_job,
    "duplicate_stop_visits": quality.duplicate_stop_visits_job,
    "stop_event_dedup": quality.stop_event_dedup_job,
    "fare_event_dedup": quality.fare_event_dedup_job,
    "label_mismatches": quality.label_mismatches_job,
    "ingest_stop_events": ingest.ingest_stop_events_job,
    "ingest_fare_events": ingest.ingest_fare_events_job,
}

# Reports whose row order is part of the result.
ORDERED: set[str] = {"revenue_hours_preview", "revenue_miles_preview"}
