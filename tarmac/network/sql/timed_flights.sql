-- The active flights with known times.
SELECT
    flight_id,
    origin_airport_id AS origin,
    destination_airport_id AS destination,
    date_trunc('minute', flight_date + departure_time::TIME) AS departs,
    departs + to_minutes(flight_duration_min) AS arrives
FROM dim_flight
WHERE is_active AND arrives IS NOT NULL
