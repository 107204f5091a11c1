SELECT
    booking_id,
    passenger_id,
    flight_id,
    airport_id,
    seat_class,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN amount::DOUBLE END AS amount,
    currency,
    CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND booking_date NOT LIKE '0000%' THEN try_cast(booking_date AS DATE) END AS booking_date,
    booking_channel,
    snapshot_date::TIMESTAMP AS insert_timestamp,
    snapshot_date::TIMESTAMP AS update_timestamp
FROM ranked_booking_rows
WHERE row_rank = 1
