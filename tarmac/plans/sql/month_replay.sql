SELECT
    unnest(names) AS table_name,
    nb_rows,
    nb_inactive::BIGINT AS nb_inactive,
    revenue_eur::DOUBLE AS revenue_eur
FROM (
    SELECT ['silver_airports', 'dim_airport'], count(*), count(deleted_date), NULL FROM dim_airport
    UNION ALL
    SELECT ['silver_flights', 'dim_flight'], count(*), count(deleted_date), NULL FROM dim_flight
    UNION ALL
    SELECT ['silver_passengers', 'dim_passenger'], count(*), count(deleted_date), NULL
    FROM dim_passenger
    UNION ALL
    SELECT ['silver_bookings'], count(*), NULL, NULL FROM silver_bookings
    UNION ALL
    SELECT ['dim_currency'], count(*), NULL, NULL FROM dim_currency
    UNION ALL
    SELECT ['fact_booking'], count(*), NULL, sum(amount_eur::DECIMAL(18, 2)) FROM fact_booking
    UNION ALL
    SELECT ['agg_revenue_daily_airline'], count(*), NULL, sum(revenue_eur::DECIMAL(18, 2))
    FROM daily_airline_revenue
) totals(names, nb_rows, nb_inactive, revenue_eur)
