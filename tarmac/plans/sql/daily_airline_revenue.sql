-- The revenue aggregate without its audit columns.
SELECT
    booking_date,
    airline,
    count(*) AS nb_bookings,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur,
    round(sum(round(amount_eur * 100)) / count(amount_eur)) / 100 AS avg_amount_eur
FROM fact_booking LEFT JOIN dim_flight USING (flight_id)
GROUP BY ALL
