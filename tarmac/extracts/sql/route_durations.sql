SELECT
    origin_airport_id,
    destination_airport_id,
    min(flight_duration_min) AS quickest_min,
    max(flight_duration_min) AS slowest_min
FROM dim_flight
WHERE is_active
GROUP BY ALL
