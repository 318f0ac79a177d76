-- Most vehicle blocks out at one moment per service date of 2026, planned and operated.
WITH w AS (
    SELECT s.*, c.full_date FROM scheduled_work s JOIN calendar c ON s.scheduled_date_key = c.date_key
    WHERE c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
), b AS (
    SELECT full_date, 'planned' AS kind, block_key, min(scheduled_start) AS a, max(scheduled_end) AS z
    FROM w WHERE scheduled_end > scheduled_start GROUP BY ALL
    UNION ALL
    SELECT w.full_date, 'operated', w.block_key, min(c.actual_start), max(c.actual_end)
    FROM completed_work c JOIN w ON c.work_item_key = w.work_item_key WHERE c.actual_end > c.actual_start GROUP BY ALL
), m AS (
    SELECT x.full_date, x.kind, x.a AS moment, count(*) AS buses
    FROM (SELECT DISTINCT full_date, kind, a FROM b) x
    JOIN b y ON x.full_date = y.full_date AND x.kind = y.kind AND y.a <= x.a AND x.a < y.z
    GROUP BY ALL
), p AS (
    SELECT full_date, kind, max(buses) AS peak, arg_min(moment, (-buses, moment)) AS moment FROM m GROUP BY ALL
)
SELECT d.full_date, coalesce(p.peak, 0) AS planned_peak, p.moment AS planned_peak_time, coalesce(o.peak, 0) AS operated_peak,
    o.moment AS operated_peak_time
FROM (SELECT DISTINCT full_date FROM w) d
LEFT JOIN p ON d.full_date = p.full_date AND p.kind = 'planned'
LEFT JOIN p o ON d.full_date = o.full_date AND o.kind = 'operated'
