-- Actual against scheduled running time of valid 2026 revenue trips, by service day type.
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
)
SELECT month_number, month_name, service_day_category, route_short_name, route_name,
    direction_completed AS direction, trip_name,
    strftime(scheduled_start, '%H:%M:%S') AS scheduled_trip_start_time,
    strftime(scheduled_end, '%H:%M:%S') AS scheduled_trip_end_time,
    scheduled_minutes AS scheduled_runtime_min,
    CAST(sum(actual_minutes) // count(actual_minutes) AS BIGINT) AS average_actual_runtime_min,
    CAST(median(actual_minutes) AS DOUBLE) AS median_actual_runtime_min,
    max(actual_minutes) AS maximum_actual_runtime_min,
    CAST(sum(actual_minutes - scheduled_minutes) // count(*) AS BIGINT) AS average_runtime_delta_min,
    CAST(median(actual_minutes - scheduled_minutes) AS DOUBLE) AS median_runtime_delta_min,
    max(actual_minutes - scheduled_minutes) AS maximum_runtime_delta_min,
    CAST(count(*) AS BIGINT) AS observation_count
FROM t
WHERE scheduled_start IS NOT NULL AND scheduled_end IS NOT NULL AND actual_start IS NOT NULL AND actual_end IS NOT NULL AND actual_minutes > 5 AND actual_minutes > 0.5 * scheduled_minutes
GROUP BY ALL
