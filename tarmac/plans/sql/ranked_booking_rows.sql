-- The keyed raw bookings; the row that a load keeps has rank 1.
SELECT
    *,
    row_number() OVER (
        PARTITION BY booking_id
        ORDER BY snapshot_date, passenger_id NULLS FIRST, flight_id NULLS FIRST,
            airport_id NULLS FIRST, seat_class NULLS FIRST, amount NULLS FIRST,
            currency NULLS FIRST, booking_date NULLS FIRST, booking_channel NULLS FIRST
    ) AS row_rank
FROM (SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''), snapshot_date FROM bookings)
WHERE booking_id IS NOT NULL
