-- Riders between the points of each pattern per month of 2026: at every point the same share of all on board gets off.
WITH RECURSIVE f AS (
    SELECT s.stop_event_key, s.pattern_key, s.pattern_point_key, c.full_date, c.year, c.month_number, c.month_name, c.day_name,
        r.route_short_name, r.route_name, d.direction_name AS direction, s.trip_name, s.stop_code,
        s.stop_name, s.scheduled_arrive, s.actual_arrive, s.scheduled_depart, s.actual_depart,
        s.board_count, s.alight_count, s.passenger_load, s.wheelchair_cycles, s.in_between
    FROM stop_event s
    JOIN calendar c ON s.arrive_date_key = c.date_key
    JOIN route r ON s.route_key = r.route_key
    JOIN trip_pattern tp ON s.pattern_key = tp.pattern_key
    JOIN direction d ON tp.direction_key = d.direction_key
    WHERE c.full_date >= DATE '2026-01-01' AND c.full_date < DATE '2027-01-01'
      AND r.route_short_name IN ('1', '10', '123', '123s', '170', '2', '20', '225', '240', '25', '26',
                                 '26s', '27', '3', '40', '41', '42', '47', '48', '50', '64', '65', '67', '68')
), p AS (
    SELECT f.month_number, f.month_name, f.pattern_key, f.pattern_point_key, pp.stop_code,
        CAST(sum(f.board_count) AS BIGINT) AS boards, CAST(sum(f.alight_count) AS BIGINT) AS alights,
        row_number() OVER (PARTITION BY f.month_number, f.month_name, f.pattern_key
                           ORDER BY pp.point_sequence, f.pattern_point_key) AS place
    FROM f JOIN pattern_point pp ON f.pattern_key = pp.pattern_key AND f.pattern_point_key = pp.pattern_point_key
    WHERE f.board_count IS NOT NULL AND f.alight_count IS NOT NULL
    GROUP BY f.month_number, f.month_name, f.pattern_key, f.pattern_point_key, pp.stop_code, pp.point_sequence
), aboard AS (
    SELECT month_number, pattern_key, place, CAST(0 AS BIGINT) AS riders FROM p WHERE place = 1
    UNION ALL
    SELECT a.month_number, a.pattern_key, a.place + 1, greatest(a.riders - p.alights, 0) + p.boards
    FROM aboard a JOIN p ON a.month_number = p.month_number AND a.pattern_key = p.pattern_key AND a.place = p.place
), s AS (
    SELECT p.*, CASE WHEN a.riders > 0 THEN least(1, CAST(p.alights AS DOUBLE) / a.riders) ELSE 0 END AS share
    FROM p JOIN aboard a ON a.month_number = p.month_number AND a.pattern_key = p.pattern_key AND a.place = p.place
), ride AS (
    SELECT month_number, month_name, pattern_key, pattern_point_key, stop_code, place + 1 AS place, CAST(boards AS DOUBLE) AS riders
    FROM p
    UNION ALL
    SELECT r.month_number, r.month_name, r.pattern_key, r.pattern_point_key, r.stop_code, r.place + 1, r.riders * (1 - s.share)
    FROM ride r JOIN s ON r.month_number = s.month_number AND r.pattern_key = s.pattern_key AND r.place = s.place
)
SELECT r.month_number, r.month_name, r.pattern_key, r.pattern_point_key AS from_point_key, s.pattern_point_key AS to_point_key,
    r.stop_code AS from_stop_code, s.stop_code AS to_stop_code, r.riders * s.share AS riders
FROM ride r JOIN s ON r.month_number = s.month_number AND r.pattern_key = s.pattern_key AND r.place = s.place
WHERE r.riders * s.share >= 0.001
