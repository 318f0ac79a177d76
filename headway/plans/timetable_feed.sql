-- Stop times of each scheduled 2026 revenue trip, from the most frequent offsets of the visits made.
WITH sw AS (
    SELECT w.work_item_key, w.pattern_key, c.full_date, date_trunc('second', w.scheduled_start) AS start
    FROM scheduled_work w
    JOIN block_item_type b ON w.block_item_type_key = b.block_item_type_key
    JOIN calendar c ON w.scheduled_date_key = c.date_key
    JOIN route r ON w.route_key = r.route_key
    WHERE b.block_item_type_code = 2
      AND c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
      AND r.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
), v AS (
    SELECT e.pattern_point_key, date_diff('second', sw.start, date_trunc('second', e.scheduled_arrive)) AS a,
        date_diff('second', sw.start, date_trunc('second', e.scheduled_depart)) AS d
    FROM stop_event e
    JOIN visit_trip vt ON e.stop_event_key = vt.stop_event_key
    JOIN completed_work cw ON vt.completed_key = cw.completed_key
    JOIN sw ON cw.work_item_key = sw.work_item_key
), a AS (
    SELECT pattern_point_key, a FROM v WHERE a IS NOT NULL GROUP BY pattern_point_key, v.a
    QUALIFY row_number() OVER (PARTITION BY pattern_point_key ORDER BY count(*) DESC, a) = 1
), d AS (
    SELECT pattern_point_key, d FROM v WHERE d IS NOT NULL GROUP BY pattern_point_key, v.d
    QUALIFY row_number() OVER (PARTITION BY pattern_point_key ORDER BY count(*) DESC, d) = 1
), p AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY pattern_key ORDER BY point_sequence NULLS FIRST, pattern_point_key NULLS FIRST) AS INTEGER) AS n
    FROM pattern_point
), s AS (
    SELECT sw.full_date, sw.work_item_key, p.n, p.stop_code, p.is_time_point,
        date_diff('second', CAST(sw.full_date AS TIMESTAMP), sw.start) + a.a AS a,
        date_diff('second', CAST(sw.full_date AS TIMESTAMP), sw.start) + d.d AS d
    FROM sw
    JOIN p ON sw.pattern_key = p.pattern_key
    LEFT JOIN a ON p.pattern_point_key = a.pattern_point_key
    LEFT JOIN d ON p.pattern_point_key = d.pattern_point_key
)
SELECT full_date AS service_date, work_item_key AS trip_id, n AS stop_sequence, stop_code AS stop_id,
    CASE WHEN a >= 0 THEN format('{:02d}:{:02d}:{:02d}', a // 3600, a // 60 % 60, a % 60) END AS arrival_time,
    CASE WHEN d >= 0 THEN format('{:02d}:{:02d}:{:02d}', d // 3600, d // 60 % 60, d % 60) END AS departure_time,
    CASE WHEN is_time_point THEN 1 ELSE 0 END AS timepoint
FROM s
