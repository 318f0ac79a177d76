-- Every fare row as often as it occurs, values unchanged.
SELECT event_date_key, completed_key, stop_event_key, fare_type_key, fare_count
FROM fare_event
