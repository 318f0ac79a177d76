-- Null count of every declared column of every input table.
SELECT 'stop_event' AS table_name, 'stop_event_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(stop_event_key))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'arrive_date_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(arrive_date_key))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'route_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(route_key))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'route_short_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(route_short_name))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'pattern_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(pattern_key))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'direction_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(direction_key))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'pattern_point_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(pattern_point_key))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'trip_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(trip_name))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'stop_code' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(stop_code))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'stop_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(stop_name))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'scheduled_arrive' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(scheduled_arrive))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'actual_arrive' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(actual_arrive))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'scheduled_depart' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(scheduled_depart))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'actual_depart' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(actual_depart))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'board_count' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(board_count))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'alight_count' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(alight_count))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'passenger_load' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(passenger_load))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'wheelchair_cycles' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(wheelchair_cycles))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'stop_event' AS table_name, 'in_between' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(in_between))::BIGINT AS null_count FROM stop_event
UNION ALL
SELECT 'fare_event' AS table_name, 'event_date_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(event_date_key))::BIGINT AS null_count FROM fare_event
UNION ALL
SELECT 'fare_event' AS table_name, 'completed_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(completed_key))::BIGINT AS null_count FROM fare_event
UNION ALL
SELECT 'fare_event' AS table_name, 'stop_event_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(stop_event_key))::BIGINT AS null_count FROM fare_event
UNION ALL
SELECT 'fare_event' AS table_name, 'fare_type_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(fare_type_key))::BIGINT AS null_count FROM fare_event
UNION ALL
SELECT 'fare_event' AS table_name, 'fare_count' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(fare_count))::BIGINT AS null_count FROM fare_event
UNION ALL
SELECT 'scheduled_work' AS table_name, 'work_item_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(work_item_key))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'scheduled_work' AS table_name, 'scheduled_date_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(scheduled_date_key))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'scheduled_work' AS table_name, 'route_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(route_key))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'scheduled_work' AS table_name, 'pattern_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(pattern_key))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'scheduled_work' AS table_name, 'block_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(block_key))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'scheduled_work' AS table_name, 'block_item_type_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(block_item_type_key))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'scheduled_work' AS table_name, 'trip_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(trip_name))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'scheduled_work' AS table_name, 'scheduled_start' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(scheduled_start))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'scheduled_work' AS table_name, 'scheduled_end' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(scheduled_end))::BIGINT AS null_count FROM scheduled_work
UNION ALL
SELECT 'completed_work' AS table_name, 'completed_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(completed_key))::BIGINT AS null_count FROM completed_work
UNION ALL
SELECT 'completed_work' AS table_name, 'work_item_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(work_item_key))::BIGINT AS null_count FROM completed_work
UNION ALL
SELECT 'completed_work' AS table_name, 'route_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(route_key))::BIGINT AS null_count FROM completed_work
UNION ALL
SELECT 'completed_work' AS table_name, 'pattern_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(pattern_key))::BIGINT AS null_count FROM completed_work
UNION ALL
SELECT 'completed_work' AS table_name, 'actual_start' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(actual_start))::BIGINT AS null_count FROM completed_work
UNION ALL
SELECT 'completed_work' AS table_name, 'actual_end' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(actual_end))::BIGINT AS null_count FROM completed_work
UNION ALL
SELECT 'completed_work' AS table_name, 'odometer_start' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(odometer_start))::BIGINT AS null_count FROM completed_work
UNION ALL
SELECT 'completed_work' AS table_name, 'odometer_end' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(odometer_end))::BIGINT AS null_count FROM completed_work
UNION ALL
SELECT 'calendar' AS table_name, 'date_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(date_key))::BIGINT AS null_count FROM calendar
UNION ALL
SELECT 'calendar' AS table_name, 'full_date' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(full_date))::BIGINT AS null_count FROM calendar
UNION ALL
SELECT 'calendar' AS table_name, 'year' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(year))::BIGINT AS null_count FROM calendar
UNION ALL
SELECT 'calendar' AS table_name, 'month_number' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(month_number))::BIGINT AS null_count FROM calendar
UNION ALL
SELECT 'calendar' AS table_name, 'month_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(month_name))::BIGINT AS null_count FROM calendar
UNION ALL
SELECT 'calendar' AS table_name, 'day_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(day_name))::BIGINT AS null_count FROM calendar
UNION ALL
SELECT 'route' AS table_name, 'route_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(route_key))::BIGINT AS null_count FROM route
UNION ALL
SELECT 'route' AS table_name, 'route_short_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(route_short_name))::BIGINT AS null_count FROM route
UNION ALL
SELECT 'route' AS table_name, 'route_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(route_name))::BIGINT AS null_count FROM route
UNION ALL
SELECT 'trip_pattern' AS table_name, 'pattern_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(pattern_key))::BIGINT AS null_count FROM trip_pattern
UNION ALL
SELECT 'trip_pattern' AS table_name, 'route_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(route_key))::BIGINT AS null_count FROM trip_pattern
UNION ALL
SELECT 'trip_pattern' AS table_name, 'direction_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(direction_key))::BIGINT AS null_count FROM trip_pattern
UNION ALL
SELECT 'trip_pattern' AS table_name, 'pattern_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(pattern_name))::BIGINT AS null_count FROM trip_pattern
UNION ALL
SELECT 'direction' AS table_name, 'direction_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(direction_key))::BIGINT AS null_count FROM direction
UNION ALL
SELECT 'direction' AS table_name, 'direction_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(direction_name))::BIGINT AS null_count FROM direction
UNION ALL
SELECT 'pattern_point' AS table_name, 'pattern_point_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(pattern_point_key))::BIGINT AS null_count FROM pattern_point
UNION ALL
SELECT 'pattern_point' AS table_name, 'pattern_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(pattern_key))::BIGINT AS null_count FROM pattern_point
UNION ALL
SELECT 'pattern_point' AS table_name, 'point_sequence' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(point_sequence))::BIGINT AS null_count FROM pattern_point
UNION ALL
SELECT 'pattern_point' AS table_name, 'stop_code' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(stop_code))::BIGINT AS null_count FROM pattern_point
UNION ALL
SELECT 'pattern_point' AS table_name, 'is_time_point' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(is_time_point))::BIGINT AS null_count FROM pattern_point
UNION ALL
SELECT 'block_item_type' AS table_name, 'block_item_type_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(block_item_type_key))::BIGINT AS null_count FROM block_item_type
UNION ALL
SELECT 'block_item_type' AS table_name, 'block_item_type_code' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(block_item_type_code))::BIGINT AS null_count FROM block_item_type
UNION ALL
SELECT 'block_item_type' AS table_name, 'description' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(description))::BIGINT AS null_count FROM block_item_type
UNION ALL
SELECT 'fare_type' AS table_name, 'fare_type_key' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(fare_type_key))::BIGINT AS null_count FROM fare_type
UNION ALL
SELECT 'fare_type' AS table_name, 'fare_type_name' AS column_name, count(*)::BIGINT AS row_count, (count(*) - count(fare_type_name))::BIGINT AS null_count FROM fare_type
