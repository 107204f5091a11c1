SELECT
    booking_id,
    flight_id,
    airport_id,
    origin_airport_id,
    EXISTS (
        SELECT * FROM flights past
        WHERE past.flight_id = booking.flight_id AND past.origin_airport_id = booking.airport_id
    ) AS was_origin
FROM silver_bookings booking JOIN dim_flight USING (flight_id)
WHERE airport_id <> origin_airport_id
