SELECT booking_date, count(*) AS nb_bookings
FROM silver_bookings
WHERE year(booking_date) = 2025 AND month(booking_date) = 9
GROUP BY ALL
