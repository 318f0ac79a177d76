-- Largest passenger fare count per fare date, operated record and fare type, all history.
SELECT event_date_key, completed_key, fare_type_key, max(fare_count) AS max_fare_count
FROM fare_event
WHERE fare_type_key IS NOT NULL AND fare_type_key NOT IN (9, 11, 14, 20) AND fare_count IS NOT NULL
GROUP BY ALL
