-- stop_event without the repeats of duplicate_stop_visits.
WITH grouped AS (
    SELECT stop_event_key,
           min(stop_event_key) OVER visit AS kept_key,
           count(*) OVER visit AS copies
    FROM stop_event
    WINDOW visit AS (PARTITION BY arrive_date_key, route_key, route_short_name, pattern_key, direction_key, pattern_point_key, trip_name, stop_code, stop_name, scheduled_arrive, actual_arrive, scheduled_depart, actual_depart, board_count, alight_count, passenger_load, wheelchair_cycles, in_between)
)
SELECT stop_event_key, arrive_date_key, route_key, route_short_name, pattern_key, direction_key, pattern_point_key, trip_name, stop_code, stop_name, scheduled_arrive, actual_arrive, scheduled_depart, actual_depart, board_count, alight_count, passenger_load, wheelchair_cycles, in_between
FROM stop_event
WHERE stop_event_key NOT IN (
    SELECT stop_event_key FROM grouped WHERE copies > 1 AND stop_event_key <> kept_key
)
