-- Monthly sums of per-trip maximum passenger fares per report route, 2023-01-01 to today.
WITH m AS (
    SELECT event_date_key, completed_key, fare_type_key, max(fare_count) AS mx
    FROM fare_event
    WHERE fare_type_key IS NOT NULL AND fare_type_key NOT IN (9, 11, 14, 20) AND fare_count IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(c.year AS VARCHAR) AS year, c.month_number, c.month_name,
    CAST(c.year AS VARCHAR) || '-' || lpad(CAST(c.month_number AS VARCHAR), 2, '0') AS year_month,
    r.route_short_name, r.route_name, CAST(sum(m.mx) AS BIGINT) AS total_fare_counts
FROM m
JOIN calendar c ON m.event_date_key = c.date_key
JOIN completed_work cw ON m.completed_key = cw.completed_key
JOIN route r ON cw.route_key = r.route_key
WHERE c.full_date >= DATE '2023-01-01' AND c.full_date <= current_date
  AND r.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
GROUP BY c.year, c.month_number, c.month_name, r.route_short_name, r.route_name
