-- Each calendar day with its service day type and season labels.
SELECT date_key, full_date, day_name,
    CASE
        WHEN day_name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday') THEN 'Weekday'
        WHEN day_name = 'Saturday' THEN 'Saturday'
        WHEN day_name = 'Sunday' THEN 'Sunday'
    END AS service_day_category,
    year + CASE WHEN month_number = 12 THEN 1 ELSE 0 END AS season_year,
    CASE WHEN month_number IN (12, 1, 2) THEN 1 WHEN month_number IN (3, 4, 5) THEN 2
         WHEN month_number IN (6, 7, 8) THEN 3 WHEN month_number IN (9, 10, 11) THEN 4 END AS season_number,
    CASE WHEN month_number IN (12, 1, 2) THEN 'Winter' WHEN month_number IN (3, 4, 5) THEN 'Spring'
         WHEN month_number IN (6, 7, 8) THEN 'Summer' WHEN month_number IN (9, 10, 11) THEN 'Fall' END AS season
FROM calendar
