WITH dated AS (
    SELECT
        booking_id,
        flight_id,
        booking_date,
        CASE WHEN booking_date IS NOT NULL
            THEN greatest(booking_date, (SELECT min(snapshot_date) FROM flights)) END AS day
    FROM silver_bookings
)
SELECT
    booking_id,
    b.flight_id,
    booking_date,
    version,
    h.aircraft_type,
    h.flight_date,
    h.departure_time,
    if(version IS NULL, NULL, h.aircraft_type IS DISTINCT FROM latest.aircraft_type)
        AS aircraft_changed
FROM dated b
LEFT JOIN flight_history h
    ON h.flight_id = b.flight_id AND valid_from <= day AND day < coalesce(valid_to, 'infinity')
LEFT JOIN silver_flights latest ON latest.flight_id = b.flight_id
