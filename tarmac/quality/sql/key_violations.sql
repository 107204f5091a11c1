WITH raw_rows AS (
    SELECT 'airports' AS feed, snapshot_date, [*COLUMNS(* EXCLUDE (snapshot_date))] AS fields
    FROM airports
    UNION ALL
    SELECT 'flights', snapshot_date, [*COLUMNS(* EXCLUDE (snapshot_date))] FROM flights
    UNION ALL
    SELECT 'passengers_en', snapshot_date, [*COLUMNS(* EXCLUDE (snapshot_date))] FROM passengers_en
    UNION ALL
    SELECT 'passengers_fr', snapshot_date, [*COLUMNS(* EXCLUDE (snapshot_date))] FROM passengers_fr
    UNION ALL
    SELECT 'bookings', snapshot_date, [*COLUMNS(* EXCLUDE (snapshot_date))] FROM bookings
)
SELECT
    split_part(feed, '_', 1) AS entity,
    snapshot_date,
    nullif(fields[1], '') AS entity_id,
    CASE
        WHEN entity_id IS NULL THEN 'null_key'
        WHEN count(DISTINCT feed) > 1 THEN 'both_feeds'
        WHEN count(DISTINCT [coalesce(field, '') FOR field IN fields]) > 1 THEN 'conflict'
        ELSE 'repeat'
    END AS violation,
    count(*) AS nb_rows
FROM raw_rows
GROUP BY entity, snapshot_date, entity_id
HAVING entity_id IS NULL OR nb_rows > 1
