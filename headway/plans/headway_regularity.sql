-- Gaps between consecutive trips at time points in 2026, scheduled against actual, per month and route.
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
), v AS (
    SELECT l.completed_key, p.stop_code, s.scheduled_depart, s.actual_depart,
        row_number() OVER (PARTITION BY l.completed_key, p.stop_code ORDER BY s.scheduled_depart, s.stop_event_key) AS turn
    FROM stop_event s
    JOIN visit_trip l ON s.stop_event_key = l.stop_event_key
    JOIN pattern_point p ON s.pattern_point_key = p.pattern_point_key
    WHERE p.is_time_point AND p.stop_code IS NOT NULL AND s.in_between <> 1
      AND s.scheduled_depart IS NOT NULL AND s.actual_depart IS NOT NULL
), o AS (
    SELECT t.month_number, t.month_name, t.route_short_name, t.route_name,
        date_trunc('second', v.scheduled_depart) AS scheduled, date_trunc('second', v.actual_depart) AS actual,
        lag(date_trunc('second', v.scheduled_depart)) OVER w AS scheduled_before,
        lag(date_trunc('second', v.actual_depart)) OVER w AS actual_before
    FROM v JOIN t ON v.completed_key = t.completed_key
    WHERE v.turn = 1
    WINDOW w AS (PARTITION BY t.full_date, t.route_short_name, t.route_name, t.direction_completed, v.stop_code
                 ORDER BY v.scheduled_depart, v.completed_key)
), g AS (
    SELECT *, date_diff('second', scheduled_before, scheduled) AS s, date_diff('second', actual_before, actual) AS a FROM o
)
SELECT month_number, month_name, route_short_name, route_name, count(s) AS gap_count,
    CAST(trunc(CAST(sum(s) AS DOUBLE) / nullif(count(s), 0)) AS BIGINT) AS average_scheduled_gap_seconds,
    CAST(trunc(CAST(sum(a) AS DOUBLE) / nullif(count(s), 0)) AS BIGINT) AS average_actual_gap_seconds,
    stddev_pop(a - s) / nullif(avg(s), 0) AS headway_variation,
    count(*) FILTER (WHERE a * 2 < s) AS bunched_gaps,
    CASE WHEN count(s) > 0 THEN CAST((2000 * count(*) FILTER (WHERE a * 2 < s) + count(s)) // (2 * count(s)) AS DOUBLE) / 10 END AS pct_bunched
FROM g GROUP BY ALL
