SELECT
    airline,
    nb_flights,
    round(minutes / nb_timed) AS avg_duration_min,
    round(minutes / (6 * nb_timed)) / 10 AS avg_duration_hours
FROM (
    SELECT
        airline,
        count(*) AS nb_flights,
        sum(flight_duration_min) AS minutes,
        count(flight_duration_min) AS nb_timed
    FROM dim_flight
    WHERE deleted_date IS NULL
    GROUP BY ALL
)
