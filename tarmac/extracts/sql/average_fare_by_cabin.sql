SELECT
    seat_class,
    count(*) AS nb_bookings,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur,
    round(sum(round(amount_eur * 100)) / count(amount_eur)) / 100 AS avg_amount_eur
FROM fact_booking
GROUP BY ALL
