SELECT iata_code, airport_name, city, count(*) AS nb_bookings
FROM silver_bookings JOIN dim_airport USING (airport_id)
GROUP BY iata_code, airport_name, city
QUALIFY row_number() OVER (ORDER BY nb_bookings DESC, iata_code, airport_name, city) <= 10
