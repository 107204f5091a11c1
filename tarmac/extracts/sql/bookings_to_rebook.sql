SELECT booking_id, passenger_id, flight_id, origin_airport_id, destination_airport_id, flight_date
FROM silver_bookings JOIN dim_flight USING (flight_id)
WHERE NOT is_active
