-- Per month, service day type, route, direction and trip in 2026: passenger fares (0 when
-- none), exact median load and arrival bands with shares; pairs on keys, not names.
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
), pv AS (
    SELECT *, date_diff('second', date_trunc('second', scheduled_arrive), date_trunc('second', actual_arrive)) AS a FROM f
    WHERE passenger_load IS NOT NULL AND actual_arrive IS NOT NULL AND scheduled_arrive IS NOT NULL
      AND in_between IS NOT NULL AND in_between <> 1
), v AS (
    SELECT month_number, month_name, service_day_category, route_short_name, route_name, direction, trip_name AS trip,
        CAST(median(passenger_load) AS DOUBLE) AS median_passenger_load,
        count(*) FILTER (WHERE a BETWEEN -60 AND 300) AS on_time_arrivals,
        count(*) FILTER (WHERE a < -60) AS early_arrivals,
        count(*) FILTER (WHERE a > 300) AS late_arrivals,
        count(*) AS n
    FROM pv GROUP BY ALL
), q AS (
    SELECT month_number, month_name, service_day_category, route_short_name, route_name, direction, trip_name AS trip,
        CAST(sum(fare_count) AS BIGINT) AS fares
    FROM ff WHERE fare_type_key IS NOT NULL AND fare_type_key NOT IN (9, 11, 14, 20) AND fare_count IS NOT NULL
    GROUP BY ALL
)
SELECT v.month_number, v.month_name, v.service_day_category, v.route_short_name, v.route_name, v.direction, v.trip,
    CAST(coalesce(q.fares, 0) AS BIGINT) AS total_fare_counts, v.median_passenger_load,
    v.on_time_arrivals, CASE WHEN v.n <> 0 THEN CAST(sign(100 * (v.on_time_arrivals)) * sign(v.n) * ((20 * abs(100 * (v.on_time_arrivals)) + abs(v.n)) // (2 * abs(v.n))) AS DOUBLE) / 10 END AS pct_on_time,
    v.early_arrivals, CASE WHEN v.n <> 0 THEN CAST(sign(100 * (v.early_arrivals)) * sign(v.n) * ((20 * abs(100 * (v.early_arrivals)) + abs(v.n)) // (2 * abs(v.n))) AS DOUBLE) / 10 END AS pct_early,
    v.late_arrivals, CASE WHEN v.n <> 0 THEN CAST(sign(100 * (v.late_arrivals)) * sign(v.n) * ((20 * abs(100 * (v.late_arrivals)) + abs(v.n)) // (2 * abs(v.n))) AS DOUBLE) / 10 END AS pct_late
FROM v LEFT JOIN q ON v.month_number = q.month_number AND v.service_day_category = q.service_day_category
    AND v.route_short_name = q.route_short_name AND v.direction = q.direction AND v.trip = q.trip
