WITH days AS (
    SELECT airline, booking_date, coalesce(revenue_eur, 0)::DECIMAL(18, 2) AS revenue
    FROM daily_airline_revenue
    WHERE booking_date IS NOT NULL
)
SELECT
    d.airline,
    d.booking_date,
    d.revenue::DOUBLE AS revenue_eur,
    sum(e.revenue) FILTER (e.booking_date > d.booking_date - 7)::DOUBLE AS revenue_7d_eur,
    sum(e.revenue) FILTER (e.booking_date >= date_trunc('month', d.booking_date))::DOUBLE
        AS revenue_mtd_eur,
    d.revenue::DOUBLE
        / max(e.revenue) FILTER (e.booking_date = d.booking_date - 7 AND e.revenue > 0) - 1
        AS week_change
FROM days d
JOIN days e ON e.airline IS NOT DISTINCT FROM d.airline AND e.booking_date <= d.booking_date
GROUP BY d.airline, d.booking_date, d.revenue
