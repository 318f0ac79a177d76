-- Stop visits whose copied route short name or direction differs from the reference tables.
SELECT s.stop_event_key,
       s.route_short_name,
       r.route_short_name AS route_table_short_name,
       s.direction_key,
       p.direction_key AS pattern_direction_key,
       s.route_short_name IS DISTINCT FROM r.route_short_name AS short_name_mismatch,
       s.direction_key IS DISTINCT FROM p.direction_key AS direction_mismatch
FROM stop_event AS s
LEFT JOIN route AS r ON r.route_key = s.route_key
LEFT JOIN trip_pattern AS p ON p.pattern_key = s.pattern_key
WHERE s.route_short_name IS DISTINCT FROM r.route_short_name
   OR s.direction_key IS DISTINCT FROM p.direction_key
