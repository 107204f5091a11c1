WITH fares AS (
    SELECT
        booking_id,
        amount_eur::DECIMAL(18, 2) AS fare,
        (origin_airport_id, destination_airport_id, seat_class) AS peers
    FROM fact_booking JOIN dim_flight USING (flight_id)
    WHERE amount_eur NOTNULL AND origin_airport_id || destination_airport_id || seat_class NOTNULL
),
quartiles AS (
    SELECT
        peers,
        list(fare ORDER BY fare)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(fare ORDER BY fare)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM fares
    GROUP BY peers
    HAVING count(*) >= 20
)
SELECT
    booking_id,
    fare::DOUBLE AS amount_eur,
    q1::DOUBLE AS q1_eur,
    q3::DOUBLE AS q3_eur,
    if(fare < q1, 'low', 'high') AS side
FROM fares JOIN quartiles USING (peers)
WHERE fare NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
