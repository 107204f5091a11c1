SELECT flight_number, string_agg(DISTINCT weekday, '' ORDER BY weekday) AS operating_days
FROM (SELECT *, strftime(flight_date, '%u') AS weekday FROM dim_flight)
WHERE is_active AND flight_number IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
