-- Seasonal fare totals, fare days and fares per observed service day per route, direction
-- and trip (daily totals paired with observed days without comparing route names).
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
    WHERE c.full_date >= DATE '2025-12-01' AND c.full_date < DATE '2027-01-01'
      AND r.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
), daily AS (
    SELECT season_year, season_number, season, full_date AS service_date, service_day_category,
        route_short_name, route_name, direction, trip_name AS trip,
        CAST(sum(fare_count) AS BIGINT) AS daily_fare_counts
    FROM ff WHERE fare_type_key IS NOT NULL AND fare_type_key NOT IN (9, 11, 14, 20) AND fare_count IS NOT NULL
    GROUP BY ALL
), f AS (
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
    WHERE c.full_date >= DATE '2025-12-01' AND c.full_date < DATE '2027-01-01'
      AND r.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
), obs AS (
    SELECT season_year, season_number, season, service_day_category, route_short_name, route_name,
        direction, trip_name AS trip, count(DISTINCT full_date) AS observed_service_days
    FROM f WHERE trip_name IS NOT NULL AND in_between IS NOT NULL AND in_between <> 1
    GROUP BY ALL
), adb AS (
    SELECT d.season_year, d.season_number, d.season, d.service_day_category, d.route_short_name,
        d.route_name, d.direction, d.trip,
        CASE WHEN max(o.observed_service_days) <> 0 THEN CAST(sign(sum(d.daily_fare_counts)) * sign(max(o.observed_service_days)) * ((20 * abs(sum(d.daily_fare_counts)) + abs(max(o.observed_service_days))) // (2 * abs(max(o.observed_service_days)))) AS DOUBLE) / 10 END AS average_daily_boardings,
        CAST(sum(d.daily_fare_counts) AS BIGINT) AS total_fare_counts,
        count(*) AS fare_service_days
    FROM daily d LEFT JOIN obs o ON d.season_year = o.season_year AND d.season_number = o.season_number
        AND d.season = o.season AND d.service_day_category = o.service_day_category
        AND d.route_short_name = o.route_short_name AND d.direction = o.direction AND d.trip = o.trip
    GROUP BY ALL
)
SELECT season_year, season_number, season, service_day_category, route_short_name, route_name,
    direction, trip, total_fare_counts, fare_service_days, average_daily_boardings
FROM adb
