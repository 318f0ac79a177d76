-- Scheduled transfers between routes at one stop in 2026, and those missed, per month, stop, routes and direction.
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
), v AS (
    SELECT stop_event_key, month_number, month_name, stop_code, route_short_name, direction,
        date_trunc('second', scheduled_arrive) AS scheduled_arrive, date_trunc('second', actual_arrive) AS actual_arrive,
        date_trunc('second', scheduled_depart) AS scheduled_depart, date_trunc('second', actual_depart) AS actual_depart
    FROM f
    WHERE in_between <> 1 AND stop_code IS NOT NULL AND scheduled_arrive IS NOT NULL AND actual_arrive IS NOT NULL
      AND scheduled_depart IS NOT NULL AND actual_depart IS NOT NULL
), c AS (
    SELECT a.month_number, a.month_name, a.stop_code, a.route_short_name AS from_route, d.route_short_name AS to_route,
        d.direction AS to_direction, d.actual_depart < a.actual_arrive + INTERVAL 60 SECOND AS lost,
        row_number() OVER (PARTITION BY a.stop_event_key, d.route_short_name, d.direction
                           ORDER BY d.scheduled_depart, d.stop_event_key) AS turn
    FROM v a JOIN v d ON a.stop_code = d.stop_code AND a.route_short_name <> d.route_short_name
      AND d.scheduled_depart >= a.scheduled_arrive + INTERVAL 120 SECOND
      AND d.scheduled_depart <= a.scheduled_arrive + INTERVAL 1800 SECOND
), n AS (
    SELECT stop_code, arg_min(stop_name, stop_key) AS stop_name FROM stop GROUP BY ALL
), g AS (
    SELECT month_number, month_name, stop_code, from_route, to_route, to_direction, count(*) AS connections,
        count(*) FILTER (WHERE lost) AS missed
    FROM c WHERE turn = 1 GROUP BY ALL
)
SELECT g.month_number, g.month_name, g.stop_code, n.stop_name, g.from_route, g.to_route, g.to_direction, g.connections, g.missed,
    CAST((2000 * g.missed + g.connections) // (2 * g.connections) AS DOUBLE) / 10 AS pct_missed
FROM g LEFT JOIN n ON g.stop_code = n.stop_code
