SELECT origin_airport_id, hour(departure_time::TIME) AS hour, count(*) AS nb_flights
FROM dim_flight
WHERE is_active
GROUP BY ALL
