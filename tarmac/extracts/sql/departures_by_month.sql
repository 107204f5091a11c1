SELECT airline, left(flight_date::VARCHAR, 7) AS month, count(*) AS nb_flights
FROM dim_flight
WHERE is_active
GROUP BY ALL
