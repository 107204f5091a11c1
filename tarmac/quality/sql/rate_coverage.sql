SELECT currency, count(*) AS nb_bookings, rate_to_eur
FROM silver_bookings LEFT JOIN dim_currency USING (currency)
GROUP BY ALL
