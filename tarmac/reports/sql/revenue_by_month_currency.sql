SELECT
    left(booking_date::VARCHAR, 7) AS month,
    currency,
    count(*) AS nb_bookings,
    sum(amount::DECIMAL(28, 10))::DECIMAL(18, 2)::DOUBLE AS revenue
FROM silver_bookings
GROUP BY ALL
