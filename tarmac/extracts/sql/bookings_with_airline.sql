SELECT booking_id, flight_id, airline, flight_number
FROM silver_bookings LEFT JOIN dim_flight USING (flight_id)
