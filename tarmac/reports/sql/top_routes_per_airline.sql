WITH routes AS (
    SELECT
        airline,
        origin_airport_id,
        destination_airport_id,
        count(*) AS nb_bookings,
        sum(amount_eur::DECIMAL(18, 2)) AS revenue
    FROM fact_booking JOIN dim_flight USING (flight_id)
    WHERE amount_eur IS NOT NULL AND airline || origin_airport_id || destination_airport_id NOTNULL
    GROUP BY ALL
)
SELECT
    airline,
    row_number() OVER (
        PARTITION BY airline ORDER BY revenue DESC, origin_airport_id, destination_airport_id
    )::INTEGER AS route_rank,
    origin_airport_id,
    destination_airport_id,
    nb_bookings,
    revenue::DOUBLE AS revenue_eur,
    (revenue / nullif(sum(revenue) OVER (PARTITION BY airline), 0))::DOUBLE AS revenue_share
FROM routes
QUALIFY route_rank <= 3
