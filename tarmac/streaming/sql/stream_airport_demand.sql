SELECT airport_id, window_start, window_start + 7 AS window_end, count(*) AS nb_bookings
FROM (
    SELECT airport_id, booking_date - unnest(range(7))::INTEGER AS window_start
    FROM silver_bookings
    WHERE airport_id IS NOT NULL AND booking_date IS NOT NULL
)
GROUP BY ALL
