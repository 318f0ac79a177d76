-- Visits without repeats whose references all hold, with labels from the reference tables.
WITH c AS (
    SELECT arrive_date_key, route_key, pattern_key, direction_key, pattern_point_key, route_short_name, trip_name, stop_code,
        stop_name, scheduled_arrive, actual_arrive, scheduled_depart, actual_depart, board_count, alight_count,
        passenger_load, wheelchair_cycles, in_between, min(stop_event_key) AS stop_event_key
    FROM stop_event GROUP BY ALL
), n AS (
    SELECT stop_code, arg_min(stop_name, stop_key) AS stop_name FROM stop GROUP BY ALL
)
SELECT c.stop_event_key, l.completed_key, d.full_date, r.route_short_name, r.route_name, i.direction_name AS direction, c.trip_name,
    p.point_sequence, p.is_time_point, p.stop_code, n.stop_name, c.scheduled_arrive, c.actual_arrive, c.scheduled_depart,
    c.actual_depart, c.board_count, c.alight_count, c.passenger_load, c.wheelchair_cycles, c.in_between
FROM c
JOIN calendar d ON c.arrive_date_key = d.date_key
JOIN route r ON c.route_key = r.route_key
JOIN trip_pattern t ON c.pattern_key = t.pattern_key
JOIN pattern_point p ON c.pattern_point_key = p.pattern_point_key
LEFT JOIN direction i ON t.direction_key = i.direction_key
LEFT JOIN visit_trip l ON c.stop_event_key = l.stop_event_key
LEFT JOIN n ON p.stop_code = n.stop_code
