-- Early, on-time and late counts and shares per month, service day type, route and direction
-- for 2026: otp_service_day's counts summed over trips, shares recomputed from the sums.
WITH v AS (
    SELECT
        c.month_number,
        c.month_name,
        CASE
            WHEN c.day_name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday') THEN 'Weekday'
            WHEN c.day_name = 'Saturday' THEN 'Saturday'
            WHEN c.day_name = 'Sunday' THEN 'Sunday'
        END AS service_day_category,
        s.route_short_name,
        d.direction_name AS direction,
        date_diff('second', date_trunc('second', s.scheduled_arrive), date_trunc('second', s.actual_arrive)) AS a,
        date_diff('second', date_trunc('second', s.scheduled_depart), date_trunc('second', s.actual_depart)) AS p
    FROM stop_event s
    JOIN calendar c ON s.arrive_date_key = c.date_key
    JOIN direction d ON s.direction_key = d.direction_key
    WHERE c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
      AND s.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
      AND s.scheduled_arrive IS NOT NULL AND s.actual_arrive IS NOT NULL
      AND s.scheduled_depart IS NOT NULL AND s.actual_depart IS NOT NULL
      AND s.in_between <> 1
), g AS (
    SELECT month_number, month_name, service_day_category, route_short_name, direction,
        CAST(count_if(a < -60) AS BIGINT) AS ea,
        CAST(count_if(a BETWEEN -60 AND 300) AS BIGINT) AS oa,
        CAST(count_if(a > 300) AS BIGINT) AS la,
        CAST(count_if(p < -60) AS BIGINT) AS ed,
        CAST(count_if(p BETWEEN -60 AND 300) AS BIGINT) AS od,
        CAST(count_if(p > 300) AS BIGINT) AS ld,
        CAST(count(*) AS BIGINT) AS n
    FROM v
    GROUP BY ALL
)
SELECT month_number, month_name, service_day_category, route_short_name, direction,
    ea AS early_arrivals, CAST((2000 * ea + n) // (2 * n) AS DOUBLE) / 10 AS pct_early_arrival,
    oa AS on_time_arrivals, CAST((2000 * oa + n) // (2 * n) AS DOUBLE) / 10 AS pct_on_time_arrival,
    la AS late_arrivals, CAST((2000 * la + n) // (2 * n) AS DOUBLE) / 10 AS pct_late_arrival,
    ed AS early_departures, CAST((2000 * ed + n) // (2 * n) AS DOUBLE) / 10 AS pct_early_departure,
    od AS on_time_departures, CAST((2000 * od + n) // (2 * n) AS DOUBLE) / 10 AS pct_on_time_departure,
    ld AS late_departures, CAST((2000 * ld + n) // (2 * n) AS DOUBLE) / 10 AS pct_late_departure,
    n AS total_stop_events
FROM g
