WITH members AS (
    SELECT
        passenger_id,
        source_system,
        left(signup_date::VARCHAR, 7) AS signup_month,
        count(*) OVER (PARTITION BY source_system, signup_month) AS cohort_size
    FROM dim_passenger
    WHERE signup_date IS NOT NULL
)
SELECT
    source_system,
    signup_month,
    left(booking_date::VARCHAR, 7) AS booking_month,
    cohort_size,
    count(DISTINCT passenger_id) AS nb_bookers,
    nb_bookers / cohort_size AS active_share,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur
FROM members JOIN fact_booking USING (passenger_id)
WHERE booking_date IS NOT NULL
GROUP BY source_system, signup_month, booking_month, cohort_size
