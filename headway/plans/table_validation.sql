-- Rows, null keys and repeated keys per input table; fare_event has no key, so its repeats
-- are whole repeated rows.
SELECT 'stop_event' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE stop_event_key IS NULL)::BIGINT AS key_nulls,
       (count(stop_event_key) - count(DISTINCT stop_event_key))::BIGINT AS key_repeats
FROM stop_event
UNION ALL
SELECT 'fare_event' AS table_name, count(*)::BIGINT AS row_count, 0::BIGINT AS key_nulls,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_date_key, completed_key, stop_event_key, fare_type_key, fare_count FROM fare_event)))::BIGINT AS key_repeats
FROM fare_event
UNION ALL
SELECT 'scheduled_work' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE work_item_key IS NULL)::BIGINT AS key_nulls,
       (count(work_item_key) - count(DISTINCT work_item_key))::BIGINT AS key_repeats
FROM scheduled_work
UNION ALL
SELECT 'completed_work' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE completed_key IS NULL)::BIGINT AS key_nulls,
       (count(completed_key) - count(DISTINCT completed_key))::BIGINT AS key_repeats
FROM completed_work
UNION ALL
SELECT 'calendar' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE date_key IS NULL)::BIGINT AS key_nulls,
       (count(date_key) - count(DISTINCT date_key))::BIGINT AS key_repeats
FROM calendar
UNION ALL
SELECT 'route' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE route_key IS NULL)::BIGINT AS key_nulls,
       (count(route_key) - count(DISTINCT route_key))::BIGINT AS key_repeats
FROM route
UNION ALL
SELECT 'trip_pattern' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE pattern_key IS NULL)::BIGINT AS key_nulls,
       (count(pattern_key) - count(DISTINCT pattern_key))::BIGINT AS key_repeats
FROM trip_pattern
UNION ALL
SELECT 'direction' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE direction_key IS NULL)::BIGINT AS key_nulls,
       (count(direction_key) - count(DISTINCT direction_key))::BIGINT AS key_repeats
FROM direction
UNION ALL
SELECT 'pattern_point' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE pattern_point_key IS NULL)::BIGINT AS key_nulls,
       (count(pattern_point_key) - count(DISTINCT pattern_point_key))::BIGINT AS key_repeats
FROM pattern_point
UNION ALL
SELECT 'block_item_type' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE block_item_type_key IS NULL)::BIGINT AS key_nulls,
       (count(block_item_type_key) - count(DISTINCT block_item_type_key))::BIGINT AS key_repeats
FROM block_item_type
UNION ALL
SELECT 'fare_type' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE fare_type_key IS NULL)::BIGINT AS key_nulls,
       (count(fare_type_key) - count(DISTINCT fare_type_key))::BIGINT AS key_repeats
FROM fare_type
