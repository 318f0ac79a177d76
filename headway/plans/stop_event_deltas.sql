-- Per stop visit in 2026 on a report route (the visit's own copy of the short name): signed
-- arrival and departure deviation in whole seconds, and its early / on time / late band.
WITH v AS (
    SELECT s.*, c.full_date, c.month_number, c.month_name, c.day_name, d.direction_name,
        date_diff('second', date_trunc('second', s.scheduled_arrive), date_trunc('second', s.actual_arrive)) AS a,
        date_diff('second', date_trunc('second', s.scheduled_depart), date_trunc('second', s.actual_depart)) AS p
    FROM stop_event s
    JOIN calendar c ON s.arrive_date_key = c.date_key
    JOIN direction d ON s.direction_key = d.direction_key
    WHERE c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
      AND s.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
)
SELECT stop_event_key, full_date, month_number, month_name, day_name, route_short_name,
    direction_name AS direction, trip_name AS trip, stop_code, stop_name, pattern_point_key,
    scheduled_arrive, scheduled_depart, in_between,
    a AS arrive_delta_seconds, p AS depart_delta_seconds,
    CASE WHEN a < -60 THEN 'early' WHEN a > 300 THEN 'late' WHEN a IS NOT NULL THEN 'on time' END AS arrive_band,
    CASE WHEN p < -60 THEN 'early' WHEN p > 300 THEN 'late' WHEN p IS NOT NULL THEN 'on time' END AS depart_band
FROM v
