SELECT origin_airport_id, strftime(flight_date, '%A') AS weekday, count(*) AS nb_flights
FROM dim_flight
WHERE is_active
GROUP BY ALL
