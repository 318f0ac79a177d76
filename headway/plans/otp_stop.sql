-- As otp_trip per stop, scheduled arrival and departure time of day and time-point flag.
WITH v AS (
    SELECT c.month_number, c.month_name, c.day_name AS day_of_week, s.route_short_name,
        d.direction_name AS direction, s.trip_name AS trip, s.stop_code, s.stop_name, pp.is_time_point,
        strftime(s.scheduled_arrive, '%H:%M:%S') AS scheduled_arrive_time,
        strftime(s.scheduled_depart, '%H:%M:%S') AS scheduled_depart_time,
        date_diff('second', date_trunc('second', s.scheduled_arrive), date_trunc('second', s.actual_arrive)) AS a,
        date_diff('second', date_trunc('second', s.scheduled_depart), date_trunc('second', s.actual_depart)) AS p
    FROM stop_event s
    JOIN calendar c ON s.arrive_date_key = c.date_key
    JOIN direction d ON s.direction_key = d.direction_key
    JOIN pattern_point pp ON s.pattern_point_key = pp.pattern_point_key
    WHERE c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
      AND s.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
      AND s.scheduled_arrive IS NOT NULL AND s.actual_arrive IS NOT NULL
      AND s.scheduled_depart IS NOT NULL AND s.actual_depart IS NOT NULL
      AND s.in_between <> 1
)
SELECT month_number, month_name, day_of_week, route_short_name, direction, trip, stop_code,
    stop_name, is_time_point, scheduled_arrive_time, scheduled_depart_time,
    CAST(sum(a) // count(a) AS BIGINT) AS average_arrive_delta_seconds,
    CAST(max(a) AS BIGINT) AS maximum_arrive_delta_seconds,
    CAST(sum(p) // count(p) AS BIGINT) AS average_depart_delta_seconds,
    CAST(max(p) AS BIGINT) AS maximum_depart_delta_seconds,
    CAST(count(*) AS BIGINT) AS observation_count
FROM v
GROUP BY ALL
