SELECT
    booking_id, booking_date, passenger_id, flight_id, airport_id, currency, seat_class,
    booking_channel, amount,
    round(amount::DECIMAL(22, 8) * rate_to_eur::DECIMAL(16, 12), 2)::DECIMAL(18, 2)::DOUBLE
        AS amount_eur,
    insert_timestamp, update_timestamp
FROM silver_bookings
LEFT JOIN (SELECT * FROM dim_currency WHERE isfinite(rate_to_eur)) USING (currency)
