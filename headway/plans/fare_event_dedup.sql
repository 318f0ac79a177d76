-- Distinct fare rows, nulls equal, with the number of times each occurs.
SELECT event_date_key, completed_key, stop_event_key, fare_type_key, fare_count, count(*)::BIGINT AS copies
FROM fare_event
GROUP BY event_date_key, completed_key, stop_event_key, fare_type_key, fare_count
