SELECT
    booking_id,
    booking_date,
    left(booking_date::VARCHAR, 7) AS booking_month,
    seat_class,
    booking_channel,
    amount_eur,
    airline,
    flight_date,
    flight_duration_min,
    flight.is_active AS flight_is_active,
    departure.iata_code AS departure_iata,
    departure.country AS departure_country,
    destination.iata_code AS destination_iata,
    destination.country AS destination_country,
    gender,
    age_bracket,
    source_system
FROM fact_booking booking
LEFT JOIN dim_flight flight USING (flight_id)
LEFT JOIN dim_passenger USING (passenger_id)
LEFT JOIN dim_airport departure ON departure.airport_id = booking.airport_id
LEFT JOIN dim_airport destination ON destination.airport_id = destination_airport_id
