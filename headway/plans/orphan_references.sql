-- Per reference between tables: child rows with a value, and those with no parent row.
SELECT 'stop_event' AS child_table, 'arrive_date_key' AS child_column, 'calendar' AS parent_table, 'date_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM calendar AS p WHERE p.date_key = c.arrive_date_key))::BIGINT AS orphan_rows
FROM stop_event AS c WHERE c.arrive_date_key IS NOT NULL
UNION ALL
SELECT 'stop_event' AS child_table, 'route_key' AS child_column, 'route' AS parent_table, 'route_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM route AS p WHERE p.route_key = c.route_key))::BIGINT AS orphan_rows
FROM stop_event AS c WHERE c.route_key IS NOT NULL
UNION ALL
SELECT 'stop_event' AS child_table, 'pattern_key' AS child_column, 'trip_pattern' AS parent_table, 'pattern_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trip_pattern AS p WHERE p.pattern_key = c.pattern_key))::BIGINT AS orphan_rows
FROM stop_event AS c WHERE c.pattern_key IS NOT NULL
UNION ALL
SELECT 'stop_event' AS child_table, 'direction_key' AS child_column, 'direction' AS parent_table, 'direction_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM direction AS p WHERE p.direction_key = c.direction_key))::BIGINT AS orphan_rows
FROM stop_event AS c WHERE c.direction_key IS NOT NULL
UNION ALL
SELECT 'stop_event' AS child_table, 'pattern_point_key' AS child_column, 'pattern_point' AS parent_table, 'pattern_point_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pattern_point AS p WHERE p.pattern_point_key = c.pattern_point_key))::BIGINT AS orphan_rows
FROM stop_event AS c WHERE c.pattern_point_key IS NOT NULL
UNION ALL
SELECT 'fare_event' AS child_table, 'event_date_key' AS child_column, 'calendar' AS parent_table, 'date_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM calendar AS p WHERE p.date_key = c.event_date_key))::BIGINT AS orphan_rows
FROM fare_event AS c WHERE c.event_date_key IS NOT NULL
UNION ALL
SELECT 'fare_event' AS child_table, 'completed_key' AS child_column, 'completed_work' AS parent_table, 'completed_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM completed_work AS p WHERE p.completed_key = c.completed_key))::BIGINT AS orphan_rows
FROM fare_event AS c WHERE c.completed_key IS NOT NULL
UNION ALL
SELECT 'fare_event' AS child_table, 'stop_event_key' AS child_column, 'stop_event' AS parent_table, 'stop_event_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stop_event AS p WHERE p.stop_event_key = c.stop_event_key))::BIGINT AS orphan_rows
FROM fare_event AS c WHERE c.stop_event_key IS NOT NULL
UNION ALL
SELECT 'fare_event' AS child_table, 'fare_type_key' AS child_column, 'fare_type' AS parent_table, 'fare_type_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fare_type AS p WHERE p.fare_type_key = c.fare_type_key))::BIGINT AS orphan_rows
FROM fare_event AS c WHERE c.fare_type_key IS NOT NULL
UNION ALL
SELECT 'scheduled_work' AS child_table, 'scheduled_date_key' AS child_column, 'calendar' AS parent_table, 'date_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM calendar AS p WHERE p.date_key = c.scheduled_date_key))::BIGINT AS orphan_rows
FROM scheduled_work AS c WHERE c.scheduled_date_key IS NOT NULL
UNION ALL
SELECT 'scheduled_work' AS child_table, 'route_key' AS child_column, 'route' AS parent_table, 'route_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM route AS p WHERE p.route_key = c.route_key))::BIGINT AS orphan_rows
FROM scheduled_work AS c WHERE c.route_key IS NOT NULL
UNION ALL
SELECT 'scheduled_work' AS child_table, 'pattern_key' AS child_column, 'trip_pattern' AS parent_table, 'pattern_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trip_pattern AS p WHERE p.pattern_key = c.pattern_key))::BIGINT AS orphan_rows
FROM scheduled_work AS c WHERE c.pattern_key IS NOT NULL
UNION ALL
SELECT 'scheduled_work' AS child_table, 'block_item_type_key' AS child_column, 'block_item_type' AS parent_table, 'block_item_type_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM block_item_type AS p WHERE p.block_item_type_key = c.block_item_type_key))::BIGINT AS orphan_rows
FROM scheduled_work AS c WHERE c.block_item_type_key IS NOT NULL
UNION ALL
SELECT 'completed_work' AS child_table, 'work_item_key' AS child_column, 'scheduled_work' AS parent_table, 'work_item_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM scheduled_work AS p WHERE p.work_item_key = c.work_item_key))::BIGINT AS orphan_rows
FROM completed_work AS c WHERE c.work_item_key IS NOT NULL
UNION ALL
SELECT 'completed_work' AS child_table, 'route_key' AS child_column, 'route' AS parent_table, 'route_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM route AS p WHERE p.route_key = c.route_key))::BIGINT AS orphan_rows
FROM completed_work AS c WHERE c.route_key IS NOT NULL
UNION ALL
SELECT 'completed_work' AS child_table, 'pattern_key' AS child_column, 'trip_pattern' AS parent_table, 'pattern_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trip_pattern AS p WHERE p.pattern_key = c.pattern_key))::BIGINT AS orphan_rows
FROM completed_work AS c WHERE c.pattern_key IS NOT NULL
UNION ALL
SELECT 'trip_pattern' AS child_table, 'route_key' AS child_column, 'route' AS parent_table, 'route_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM route AS p WHERE p.route_key = c.route_key))::BIGINT AS orphan_rows
FROM trip_pattern AS c WHERE c.route_key IS NOT NULL
UNION ALL
SELECT 'trip_pattern' AS child_table, 'direction_key' AS child_column, 'direction' AS parent_table, 'direction_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM direction AS p WHERE p.direction_key = c.direction_key))::BIGINT AS orphan_rows
FROM trip_pattern AS c WHERE c.direction_key IS NOT NULL
UNION ALL
SELECT 'pattern_point' AS child_table, 'pattern_key' AS child_column, 'trip_pattern' AS parent_table, 'pattern_key' AS parent_column,
       count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM trip_pattern AS p WHERE p.pattern_key = c.pattern_key))::BIGINT AS orphan_rows
FROM pattern_point AS c WHERE c.pattern_key IS NOT NULL
