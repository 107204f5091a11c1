SELECT
    booking_id,
    flight_id,
    booking_date,
    flight_date,
    (flight_date - booking_date)::INTEGER AS lead_days,
    lead_days <= 3 AS is_last_minute
FROM silver_bookings LEFT JOIN dim_flight USING (flight_id)
