WITH first_keys AS (
    SELECT entity
    FROM raw_keys
    WHERE snapshot_date = '2025-08-31'
        AND entity_id IS NOT NULL
        AND entity IN (SELECT entity FROM snapshot_days WHERE snapshot_date = '2025-08-31')
    GROUP BY entity, entity_id
),
first_facts AS (
    SELECT booking_date, airline, amount_eur::DECIMAL(18, 2) AS euros
    FROM fact_booking
    LEFT JOIN (SELECT * FROM flight_snapshots WHERE snapshot_date = '2025-08-31') USING (flight_id)
    WHERE insert_timestamp = '2025-08-31'
)
SELECT
    unnest(names) AS table_name,
    nb_rows,
    nb_inactive::BIGINT AS nb_inactive,
    revenue_eur::DOUBLE AS revenue_eur
FROM (
    SELECT ['silver_airports', 'dim_airport'], count(*), 0, NULL
    FROM first_keys WHERE entity = 'airports'
    UNION ALL
    SELECT ['silver_flights', 'dim_flight'], count(*), 0, NULL
    FROM first_keys WHERE entity = 'flights'
    UNION ALL
    SELECT ['silver_passengers', 'dim_passenger'], count(*), 0, NULL
    FROM first_keys WHERE entity = 'passengers'
    UNION ALL
    SELECT ['silver_bookings'], count(*), NULL, NULL FROM first_facts
    UNION ALL
    SELECT ['dim_currency'], count(*), NULL, NULL FROM dim_currency
    UNION ALL
    SELECT ['fact_booking'], count(*), NULL, sum(euros) FROM first_facts
    UNION ALL
    SELECT ['agg_revenue_daily_airline'], count(DISTINCT (booking_date, airline)), NULL, sum(euros)
    FROM first_facts
) totals(names, nb_rows, nb_inactive, revenue_eur)
