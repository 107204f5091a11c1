SELECT
    (insert_timestamp::DATE - booking_date)::INTEGER AS delay_days,
    count(*) AS nb_bookings,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur,
    sum(nb_bookings) OVER (ORDER BY delay_days) / sum(nb_bookings) OVER () AS share_arrived
FROM fact_booking
WHERE booking_date IS NOT NULL AND insert_timestamp > '2025-08-31'
GROUP BY delay_days
