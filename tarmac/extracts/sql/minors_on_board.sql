SELECT
    booking_id,
    flight_id,
    passenger_id,
    (
        year(flight_date) - year(birth_date)
        - (strftime(flight_date, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER
    )::INTEGER AS age
FROM silver_bookings
JOIN silver_flights USING (flight_id)
JOIN silver_passengers USING (passenger_id)
WHERE age BETWEEN 0 AND 17
