-- The days on which each dimension has rows in all its feeds, with their neighbours.
SELECT
    entity,
    snapshot_date,
    lag(snapshot_date) OVER in_order AS previous_date,
    lead(snapshot_date) OVER in_order AS next_date
FROM (
    SELECT 'airports' AS entity, snapshot_date FROM airports
    UNION SELECT 'flights', snapshot_date FROM flights
    UNION SELECT 'passengers', snapshot_date FROM passengers_en
    WHERE snapshot_date IN (SELECT snapshot_date FROM passengers_fr)
)
WINDOW in_order AS (PARTITION BY entity ORDER BY snapshot_date)
