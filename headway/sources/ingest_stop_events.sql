-- Every stop visit exactly once, values unchanged.
SELECT stop_event_key, arrive_date_key, route_key, route_short_name, pattern_key, direction_key, pattern_point_key, trip_name, stop_code, stop_name, scheduled_arrive, actual_arrive, scheduled_depart, actual_depart, board_count, alight_count, passenger_load, wheelchair_cycles, in_between
FROM stop_event
