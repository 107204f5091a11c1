WITH trips AS (
    SELECT booking_id, passenger_id, flight_id, departs, arrives
    FROM silver_bookings JOIN timed_flights USING (flight_id)
    WHERE arrives > departs
),
seats AS (SELECT * EXCLUDE (booking_id), count(*) AS n FROM trips GROUP BY ALL),
clashes AS (
    SELECT
        a.passenger_id,
        a.flight_id,
        sum(b.n)::BIGINT - 1 AS nb_clashes,
        a.n - 1 AS nb_same_flight
    FROM seats a
    JOIN seats b
        ON a.passenger_id = b.passenger_id AND a.departs < b.arrives AND b.departs < a.arrives
    GROUP BY ALL
)
SELECT booking_id, passenger_id, flight_id, nb_clashes, nb_same_flight
FROM trips JOIN clashes USING (passenger_id, flight_id)
WHERE nb_clashes > 0
