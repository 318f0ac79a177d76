-- Boardings of all operated trips in 2026, scaled up from those with a working counter.
WITH sw AS (
    SELECT w.work_item_key, w.pattern_key, c.full_date, c.month_number, c.month_name, c.day_name,
        CASE
            WHEN c.day_name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday') THEN 'Weekday'
            WHEN c.day_name = 'Saturday' THEN 'Saturday'
            WHEN c.day_name = 'Sunday' THEN 'Sunday'
        END AS service_day_category,
        r.route_short_name, r.route_name, w.trip_name, w.scheduled_start, w.scheduled_end
    FROM scheduled_work w
    JOIN block_item_type b ON w.block_item_type_key = b.block_item_type_key
    JOIN calendar c ON w.scheduled_date_key = c.date_key
    JOIN route r ON w.route_key = r.route_key
    WHERE b.block_item_type_code = 2
      AND c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
      AND r.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
), pd AS (
    SELECT tp.pattern_key, d.direction_name
    FROM trip_pattern tp JOIN direction d ON tp.direction_key = d.direction_key
), t AS (
    SELECT cw.completed_key, cw.work_item_key, sw.full_date, sw.month_number, sw.month_name,
        sw.day_name, sw.service_day_category, sw.route_short_name, sw.route_name, sw.trip_name,
        pc.direction_name AS direction_completed, ps.direction_name AS direction_scheduled,
        sw.scheduled_start, sw.scheduled_end, cw.actual_start, cw.actual_end,
        date_diff('minute', date_trunc('minute', sw.scheduled_start), date_trunc('minute', sw.scheduled_end)) AS scheduled_minutes,
        date_diff('minute', date_trunc('minute', cw.actual_start), date_trunc('minute', cw.actual_end)) AS actual_minutes,
        cw.odometer_start, cw.odometer_end, cw.odometer_end - cw.odometer_start AS odometer_miles
    FROM completed_work cw
    JOIN sw ON cw.work_item_key = sw.work_item_key
    LEFT JOIN pd pc ON cw.pattern_key = pc.pattern_key
    LEFT JOIN pd ps ON sw.pattern_key = ps.pattern_key
), visits AS (
    SELECT * FROM stop_event JOIN visit_trip USING (stop_event_key)
    WHERE stop_event_key IN (
        SELECT min(stop_event_key) FROM stop_event
        GROUP BY arrive_date_key, route_key, route_short_name, pattern_key, direction_key, pattern_point_key, trip_name, stop_code, stop_name, scheduled_arrive, actual_arrive, scheduled_depart, actual_depart, board_count, alight_count, passenger_load, wheelchair_cycles, in_between
    )
), trips AS (
    SELECT work_item_key, month_number, month_name, service_day_category, route_short_name, route_name,
        direction_scheduled AS direction, sum(board_count) AS boards
    FROM (SELECT work_item_key, completed_key, month_number, month_name, service_day_category, route_short_name,
        route_name, direction_scheduled FROM t) LEFT JOIN (SELECT completed_key, board_count FROM visits) USING (completed_key)
    GROUP BY ALL
)
SELECT month_number, month_name, service_day_category, route_short_name, route_name, direction,
    count(*) AS operated_trips, count(boards) AS counted_trips, CAST(coalesce(sum(boards), 0) AS BIGINT) AS counted_boards,
    CAST((2 * sum(boards) * count(*) + count(boards)) // nullif(2 * count(boards), 0) AS BIGINT) AS estimated_boards
FROM trips
GROUP BY ALL
