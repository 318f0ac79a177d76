-- Peak passenger load of each operated trip against its seats, per month and route in 2026.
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
), peaks AS (
    SELECT completed_key, max(passenger_load) AS peak_load
    FROM stop_event JOIN visit_trip USING (stop_event_key)
    GROUP BY completed_key HAVING max(passenger_load) IS NOT NULL
), loads AS (
    SELECT t.*, peak_load, peak_load / CAST(CASE WHEN seat_count > 0 THEN seat_count ELSE 40 END AS DOUBLE) AS load_factor
    FROM t JOIN peaks USING (completed_key) LEFT JOIN trip_vehicle USING (completed_key)
)
SELECT month_number, month_name, route_short_name, route_name, count(*) AS counted_trips,
    CAST(trunc(sum(peak_load) / count(*)) AS BIGINT) AS average_peak_load, max(peak_load) AS maximum_peak_load,
    avg(load_factor) AS average_load_factor, max(load_factor) AS maximum_load_factor,
    count(*) FILTER (load_factor > 1) AS crowded_trips,
    CAST((2000 * count(*) FILTER (load_factor > 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS pct_crowded
FROM loads
GROUP BY ALL
