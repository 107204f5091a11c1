-- One conformed row per passenger and day on which both feeds have rows; English wins.
SELECT *
FROM conform_passengers
WHERE passenger_id IS NOT NULL
    AND snapshot_date IN (SELECT snapshot_date FROM snapshot_days WHERE entity = 'passengers')
QUALIFY row_number() OVER (PARTITION BY passenger_id, snapshot_date ORDER BY source_system) = 1
