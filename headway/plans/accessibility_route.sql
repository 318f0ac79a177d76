-- Bicycle fares and lift cycles (once per fare row) per route and direction, 2026, groups with use.
WITH ff AS (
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
)
SELECT month_number, month_name, day_name AS day_of_week, route_short_name, route_name, direction,
    CAST(sum(CASE WHEN fare_type_key = 11 THEN fare_count ELSE 0 END) AS BIGINT) AS bike_count,
    CAST(sum(coalesce(wheelchair_cycles, 0)) AS BIGINT) AS wheelchair_count,
    CAST(sum(CASE WHEN fare_type_key = 11 THEN fare_count ELSE 0 END) + sum(coalesce(wheelchair_cycles, 0)) AS BIGINT) AS total_bike_and_wheelchair_count
FROM ff
GROUP BY ALL
HAVING sum(CASE WHEN fare_type_key = 11 THEN fare_count ELSE 0 END) + sum(coalesce(wheelchair_cycles, 0)) > 0
