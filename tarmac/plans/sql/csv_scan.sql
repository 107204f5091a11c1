SELECT
    file_path,
    snapshot_date,
    record['booking_id'] AS booking_id,
    record['passenger_id'] AS passenger_id,
    record['flight_id'] AS flight_id,
    record['airport_id'] AS airport_id,
    record['seat_class'] AS seat_class,
    record['amount'] AS amount,
    record['currency'] AS currency,
    record['booking_date'] AS booking_date,
    record['booking_channel'] AS booking_channel
FROM inbox_records
WHERE feed = 'bookings'
