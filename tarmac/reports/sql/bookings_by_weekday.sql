SELECT
    strftime(booking_date, '%u')::BIGINT AS weekday_num,
    strftime(booking_date, '%A') AS weekday,
    count(*) AS nb_bookings
FROM silver_bookings
GROUP BY ALL
