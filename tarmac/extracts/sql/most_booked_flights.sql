SELECT flight_id, count(*) AS nb_bookings
FROM silver_bookings
WHERE flight_id IS NOT NULL
GROUP BY flight_id
QUALIFY row_number() OVER (ORDER BY nb_bookings DESC, flight_id) <= 10
