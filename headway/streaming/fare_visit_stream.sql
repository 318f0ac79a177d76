-- Counted boardings against passenger fares of every operated trip, with the side that seems broken.
WITH f AS (
    SELECT stop_event_key, sum(fare_count) AS fares FROM fare_event
    WHERE fare_type_key IS NOT NULL AND fare_type_key NOT IN (9, 11, 14, 20) GROUP BY ALL
), t AS (
    SELECT l.completed_key, CAST(sum(s.board_count) AS BIGINT) AS boards, CAST(coalesce(sum(f.fares), 0) AS BIGINT) AS fares
    FROM stop_event s
    JOIN visit_trip l ON s.stop_event_key = l.stop_event_key
    LEFT JOIN f ON s.stop_event_key = f.stop_event_key
    WHERE l.completed_key IS NOT NULL GROUP BY ALL
)
SELECT completed_key, boards, fares,
    CASE WHEN boards >= 10 AND fares = 0 THEN 'fare box' WHEN coalesce(boards, 0) = 0 AND fares >= 10 THEN 'counter' END AS alarm
FROM t
