SELECT flight_id, airline, flight_date, is_active
FROM dim_flight ANTI JOIN silver_bookings USING (flight_id)
