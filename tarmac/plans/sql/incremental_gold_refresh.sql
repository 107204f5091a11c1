WITH latest AS (
    SELECT max(snapshot_date) AS day FROM raw_keys WHERE feed IN ('bookings', 'flights')
),
old_flights AS (
    SELECT flight_id, arg_max_null(airline, snapshot_date) AS airline
    FROM flight_snapshots
    WHERE snapshot_date < (SELECT day FROM latest)
    GROUP BY ALL
),
old_state AS (
    SELECT
        booking_date,
        airline,
        count(*) AS nb_bookings,
        sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur,
        round(sum(round(amount_eur * 100)) / count(amount_eur)) / 100 AS avg_amount_eur
    FROM fact_booking LEFT JOIN old_flights USING (flight_id)
    WHERE insert_timestamp < (SELECT day FROM latest)
    GROUP BY ALL
)
SELECT
    coalesce(n.booking_date, o.booking_date) AS booking_date,
    coalesce(n.airline, o.airline) AS airline,
    CASE
        WHEN o.nb_bookings IS NULL THEN 'inserted'
        WHEN n.nb_bookings IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_type,
    n.nb_bookings,
    n.revenue_eur,
    n.avg_amount_eur
FROM old_state o
FULL JOIN daily_airline_revenue n
    ON o.booking_date IS NOT DISTINCT FROM n.booking_date
    AND o.airline IS NOT DISTINCT FROM n.airline
WHERE (o.nb_bookings, o.revenue_eur, o.avg_amount_eur)
    IS DISTINCT FROM (n.nb_bookings, n.revenue_eur, n.avg_amount_eur)
