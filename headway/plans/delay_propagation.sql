-- Runs of consecutive late trips of each vehicle block and date of 2026.
WITH sw AS (
    SELECT w.work_item_key, w.block_key, w.pattern_key, c.full_date, c.month_number, c.month_name, c.day_name,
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
    SELECT cw.completed_key, cw.work_item_key, sw.block_key, sw.full_date, sw.month_number, sw.month_name,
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
), o AS (
    SELECT full_date, block_key, work_item_key, route_short_name, scheduled_start,
        date_diff('second', date_trunc('second', scheduled_end), date_trunc('second', actual_end)) AS delay
    FROM t WHERE scheduled_end IS NOT NULL AND actual_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY work_item_key ORDER BY completed_key) = 1
), r AS (
    SELECT *, count(*) FILTER (WHERE delay <= 300) OVER w AS run, lead(work_item_key) OVER w AS next_item
    FROM o WINDOW w AS (PARTITION BY full_date, block_key ORDER BY scheduled_start, work_item_key)
)
SELECT full_date, block_key, first(work_item_key ORDER BY scheduled_start, work_item_key) AS first_work_item_key,
    first(route_short_name ORDER BY scheduled_start, work_item_key) AS first_route, count(*) AS late_trips,
    first(delay ORDER BY scheduled_start, work_item_key) AS first_delay_seconds, max(delay) AS maximum_delay_seconds,
    count(next_item) = count(*) AS recovered
FROM r WHERE delay > 300 GROUP BY full_date, block_key, run
