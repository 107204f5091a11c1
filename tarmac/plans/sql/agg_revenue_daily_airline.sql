SELECT
    *,
    greatest(
        (SELECT max(update_timestamp) FROM fact_booking),
        (SELECT max(update_timestamp) FROM dim_flight)
    ) AS insert_timestamp,
    greatest(
        (SELECT max(update_timestamp) FROM fact_booking),
        (SELECT max(update_timestamp) FROM dim_flight)
    ) AS update_timestamp
FROM daily_airline_revenue
