WITH previous AS (
    SELECT
        booking_date,
        airline,
        sum(round(amount::DECIMAL(22, 8) * rate, 2))::DOUBLE AS previous_revenue_eur
    FROM silver_bookings
    LEFT JOIN (VALUES ('EUR', 1.0), ('USD', 0.92), ('GBP', 1.16)) r(currency, rate) USING (currency)
    LEFT JOIN dim_flight USING (flight_id)
    GROUP BY ALL
)
SELECT
    a.*,
    previous_revenue_eur,
    TIMESTAMP '2025-10-02 09:30:00' AS insert_timestamp,
    TIMESTAMP '2025-10-02 09:30:00' AS update_timestamp
FROM daily_airline_revenue a
JOIN previous p ON a.booking_date IS NOT DISTINCT FROM p.booking_date
    AND a.airline IS NOT DISTINCT FROM p.airline
