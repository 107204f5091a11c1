SELECT
    airline,
    round(60 * sum(round(amount_eur * 100)) / sum(flight_duration_min)) / 100 AS eur_per_hour
FROM fact_booking JOIN dim_flight USING (flight_id)
WHERE amount_eur IS NOT NULL AND flight_duration_min > 0
GROUP BY ALL
