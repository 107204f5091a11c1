WITH gaps AS (
    SELECT
        *,
        booking_date - lag(booking_date) OVER (PARTITION BY passenger_id ORDER BY booking_date)
            AS gap
    FROM fact_booking
    WHERE passenger_id IS NOT NULL AND booking_date IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 2) OVER (PARTITION BY passenger_id ORDER BY booking_date) AS burst
    FROM gaps
)
SELECT
    passenger_id,
    min(booking_date) AS first_date,
    max(booking_date) AS last_date,
    count(*) AS nb_bookings,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur
FROM numbered
GROUP BY passenger_id, burst
