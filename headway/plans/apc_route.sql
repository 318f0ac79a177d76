-- Boardings, alightings and mean, median and peak load per month, day of week, route and
-- direction for 2026, over visits with all three counts.
WITH f AS (
    SELECT s.stop_event_key, c.full_date, c.year, c.month_number, c.month_name, c.day_name,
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
)
SELECT month_number, month_name, day_name AS day_of_week, route_short_name, route_name, direction,
    CAST(sum(board_count) AS BIGINT) AS total_boards,
    max(board_count) AS maximum_boards_at_a_stop,
    CAST(sum(alight_count) AS BIGINT) AS total_alights,
    max(alight_count) AS maximum_alights_at_a_stop,
    CAST(sum(passenger_load) // count(passenger_load) AS BIGINT) AS average_passenger_load,
    CAST(median(passenger_load) AS DOUBLE) AS median_passenger_load,
    max(passenger_load) AS maximum_passenger_load,
    CAST(count(*) AS BIGINT) AS observation_count
FROM f
WHERE board_count IS NOT NULL AND alight_count IS NOT NULL AND passenger_load IS NOT NULL
GROUP BY ALL
