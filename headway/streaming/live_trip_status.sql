-- Latest visit and state of every operated trip.
WITH e AS (
    SELECT DISTINCT p.pattern_key, p.pattern_point_key, TRUE AS at_end
    FROM pattern_point p
    JOIN (SELECT pattern_key, max(point_sequence) AS last FROM pattern_point GROUP BY ALL) m
      ON p.pattern_key = m.pattern_key AND p.point_sequence = m.last
), v AS (
    SELECT l.completed_key, s.stop_event_key, s.stop_code, coalesce(s.actual_depart, s.actual_arrive) AS last_seen,
        CASE WHEN s.actual_depart IS NOT NULL THEN s.scheduled_depart ELSE s.scheduled_arrive END AS scheduled, e.at_end
    FROM stop_event s
    JOIN visit_trip l ON s.stop_event_key = l.stop_event_key
    LEFT JOIN e ON s.pattern_key = e.pattern_key AND s.pattern_point_key = e.pattern_point_key
    WHERE l.completed_key IS NOT NULL AND (s.actual_depart IS NOT NULL OR s.actual_arrive IS NOT NULL)
), t AS (
    SELECT *, coalesce(bool_or(at_end) OVER (PARTITION BY completed_key), FALSE) AS finished,
        max(last_seen) OVER () AS newest,
        row_number() OVER (PARTITION BY completed_key ORDER BY last_seen DESC, stop_event_key) AS turn
    FROM v
)
SELECT completed_key, stop_code, last_seen,
    date_diff('second', date_trunc('second', scheduled), date_trunc('second', last_seen)) AS delay_seconds,
    CASE WHEN finished THEN 'finished' WHEN last_seen < newest - INTERVAL 15 MINUTE THEN 'silent' ELSE 'running' END AS status
FROM t WHERE turn = 1
