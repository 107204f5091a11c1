SELECT
    booking_channel,
    count(*) AS nb_bookings,
    round(1000 * nb_bookings / (SELECT count(*) FROM silver_bookings)) / 10 AS pct
FROM silver_bookings
GROUP BY booking_channel
