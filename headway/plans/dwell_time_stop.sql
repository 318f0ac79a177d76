-- Seconds that buses stand at stops in 2026, per month, route, direction, trip and stop.
WITH f AS (
    SELECT s.stop_event_key, c.full_date, c.year, c.month_number, c.month_name, c.day_name,
        r.route_short_name, r.route_name, d.direction_name AS direction, s.trip_name, s.stop_code,
        s.stop_name, s.scheduled_arrive, s.actual_arrive, s.scheduled_depart, s.actual_depart,
        s.board_count, s.alight_count, s.passenger_load, s.wheelchair_cycles, s.in_between
    FROM stop_event s
    JOIN calendar c ON s.arrive_date_key = c.date_key
    JOIN route r ON s.route_key = r.route_key
    JOIN trip_pattern tp ON s.pattern_key = tp.pattern_key
    JOIN direction d ON tp.direction_key = d.direction_key
    WHERE c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
      AND r.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
), d AS (
    SELECT *, date_diff('second', date_trunc('second', actual_arrive), date_trunc('second', actual_depart)) AS dwell
    FROM f WHERE actual_arrive IS NOT NULL AND actual_depart IS NOT NULL AND in_between <> 1
), n AS (
    SELECT stop_code, arg_min(stop_name, stop_key) AS official FROM stop GROUP BY ALL
), g AS (
    SELECT month_number, month_name, route_short_name, route_name, direction, trip_name AS trip, stop_code,
        CAST(trunc(CAST(sum(dwell) AS DOUBLE) / count(*)) AS BIGINT) AS average_dwell_seconds,
        CAST(median(dwell) AS DOUBLE) AS median_dwell_seconds, max(dwell) AS maximum_dwell_seconds, count(*) AS observation_count
    FROM d GROUP BY ALL
)
SELECT g.month_number, g.month_name, g.route_short_name, g.route_name, g.direction, g.trip, g.stop_code,
    n.official AS stop_name, g.average_dwell_seconds, g.median_dwell_seconds, g.maximum_dwell_seconds, g.observation_count
FROM g LEFT JOIN n ON g.stop_code = n.stop_code
