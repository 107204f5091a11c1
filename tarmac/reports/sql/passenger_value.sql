SELECT
    *,
    rank() OVER (ORDER BY revenue_eur DESC) AS revenue_rank,
    (1 + 10 * (revenue_rank - 1) // count(*) OVER ())::INTEGER AS decile
FROM (
    SELECT
        passenger_id,
        count(booking_id) AS nb_bookings,
        coalesce(sum(amount_eur::DECIMAL(18, 2))::DOUBLE, 0) AS revenue_eur,
        max(booking_date) AS last_booking_date
    FROM dim_passenger LEFT JOIN fact_booking USING (passenger_id)
    GROUP BY ALL
)
