SELECT flight_id, sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur
FROM fact_booking
GROUP BY ALL
