-- Per month and report route in 2026: boardings, passenger fares, revenue hours and miles,
-- and fares per revenue hour; one row per month and route present in any part.
WITH f AS (
    SELECT s.stop_event_key, c.full_date, c.year, c.month_number, c.month_name, c.day_name,
        CASE
            WHEN c.day_name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday') THEN 'Weekday'
            WHEN c.day_name = 'Saturday' THEN 'Saturday'
            WHEN c.day_name = 'Sunday' THEN 'Sunday'
        END AS service_day_category,
        CASE WHEN c.month_number IN (12, 1, 2) THEN 1 WHEN c.month_number IN (3, 4, 5) THEN 2
             WHEN c.month_number IN (6, 7, 8) THEN 3 WHEN c.month_number IN (9, 10, 11) THEN 4 END AS season_number,
        CASE WHEN c.month_number IN (12, 1, 2) THEN 'Winter' WHEN c.month_number IN (3, 4, 5) THEN 'Spring'
             WHEN c.month_number IN (6, 7, 8) THEN 'Summer' WHEN c.month_number IN (9, 10, 11) THEN 'Fall' END AS season,
        c.year + CASE WHEN c.month_number = 12 THEN 1 ELSE 0 END AS season_year,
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
), ff AS (
    SELECT c.full_date, c.year, c.month_number, c.month_name, c.day_name,
        CASE
            WHEN c.day_name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday') THEN 'Weekday'
            WHEN c.day_name = 'Saturday' THEN 'Saturday'
            WHEN c.day_name = 'Sunday' THEN 'Sunday'
        END AS service_day_category,
        CASE WHEN c.month_number IN (12, 1, 2) THEN 1 WHEN c.month_number IN (3, 4, 5) THEN 2
             WHEN c.month_number IN (6, 7, 8) THEN 3 WHEN c.month_number IN (9, 10, 11) THEN 4 END AS season_number,
        CASE WHEN c.month_number IN (12, 1, 2) THEN 'Winter' WHEN c.month_number IN (3, 4, 5) THEN 'Spring'
             WHEN c.month_number IN (6, 7, 8) THEN 'Summer' WHEN c.month_number IN (9, 10, 11) THEN 'Fall' END AS season,
        c.year + CASE WHEN c.month_number = 12 THEN 1 ELSE 0 END AS season_year,
        r.route_short_name, r.route_name, d.direction_name AS direction, s.trip_name, s.stop_code,
        s.stop_name, fe.stop_event_key, fe.completed_key, fe.fare_type_key, fe.fare_count,
        s.wheelchair_cycles
    FROM fare_event fe
    JOIN calendar c ON fe.event_date_key = c.date_key
    JOIN completed_work cw ON fe.completed_key = cw.completed_key
    JOIN route r ON cw.route_key = r.route_key
    JOIN stop_event s ON fe.stop_event_key = s.stop_event_key
    JOIN trip_pattern tp ON s.pattern_key = tp.pattern_key
    JOIN direction d ON tp.direction_key = d.direction_key
    WHERE c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
      AND r.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
), sw AS (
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
), parts AS (
    SELECT month_number, month_name, route_short_name, route_name, CAST(sum(board_count) AS BIGINT) AS boards,
        NULL::BIGINT AS fares, NULL::BIGINT AS minutes, NULL::DECIMAL(18,1) AS miles
    FROM f WHERE board_count IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT month_number, month_name, route_short_name, route_name, NULL, CAST(sum(fare_count) AS BIGINT), NULL, NULL
    FROM ff WHERE fare_type_key IS NOT NULL AND fare_type_key NOT IN (9, 11, 14, 20) AND fare_count IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT month_number, month_name, route_short_name, route_name, NULL, NULL, CAST(sum(actual_minutes) AS BIGINT), NULL
    FROM t WHERE actual_start IS NOT NULL AND actual_end IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT month_number, month_name, route_short_name, route_name, NULL, NULL, NULL, sum(odometer_miles)
    FROM t WHERE odometer_end > odometer_start GROUP BY ALL
), s AS (
    SELECT month_number, month_name, route_short_name, route_name, max(boards) AS boards,
        max(fares) AS fares, max(minutes) AS minutes, max(miles) AS miles
    FROM parts GROUP BY ALL
)
SELECT month_number, month_name, route_short_name, route_name, boards AS total_boards,
    fares AS total_fare_counts, CAST(minutes AS DOUBLE) / 60 AS revenue_hours,
    CAST(miles AS DOUBLE) AS revenue_miles,
    CASE WHEN minutes <> 0 THEN CAST(sign(60 * fares) * sign(minutes) * ((20 * abs(60 * fares) + abs(minutes)) // (2 * abs(minutes))) AS DOUBLE) / 10 END AS fares_per_revenue_hour
FROM s
