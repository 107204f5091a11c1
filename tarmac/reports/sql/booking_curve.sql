SELECT
    airline,
    (flight_date - booking_date)::INTEGER AS lead_days,
    count(*) AS nb_bookings,
    avg(amount_eur) AS avg_amount_eur,
    sum(nb_bookings) OVER (PARTITION BY airline ORDER BY lead_days DESC)
        / sum(nb_bookings) OVER (PARTITION BY airline) AS share_sold
FROM fact_booking JOIN dim_flight USING (flight_id)
WHERE lead_days IS NOT NULL
GROUP BY airline, lead_days
