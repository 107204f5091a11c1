SELECT
    currency,
    sum(amount::DECIMAL(28, 10))::DECIMAL(18, 2)::DOUBLE AS revenue_original_currency,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur
FROM fact_booking
GROUP BY GROUPING SETS ((currency), ())
