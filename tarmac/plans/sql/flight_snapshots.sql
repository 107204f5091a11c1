-- One typed row per flight and snapshot.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND flight_date NOT LIKE '0000%' THEN try_cast(flight_date AS DATE) END AS flight_date,
    CASE WHEN regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
        THEN departure_time::TIME::VARCHAR END AS departure_time,
    CASE WHEN regexp_full_match(arrival_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
        THEN arrival_time::TIME::VARCHAR END AS arrival_time
)
FROM (SELECT DISTINCT nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''), snapshot_date FROM flights)
WHERE flight_id IS NOT NULL
