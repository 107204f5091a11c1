SELECT booking_id, amount, currency, rate_to_eur, amount_eur
FROM fact_booking LEFT JOIN dim_currency USING (currency)
