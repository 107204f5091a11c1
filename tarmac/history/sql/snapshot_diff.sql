WITH all_rows AS (
    SELECT 'airports' AS entity, * RENAME (airport_id AS entity_id) FROM airport_snapshots
    UNION ALL BY NAME
    SELECT 'flights' AS entity, * RENAME (flight_id AS entity_id) FROM flight_snapshots
    UNION ALL BY NAME
    SELECT 'passengers' AS entity, * RENAME (passenger_id AS entity_id) FROM passenger_snapshots
),
cells AS (
    SELECT *
    FROM (SELECT COLUMNS(* EXCLUDE (snapshot_date))::VARCHAR, snapshot_date FROM all_rows)
    UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (entity, entity_id, snapshot_date)))
    )
),
later AS (
    SELECT entity, entity_id, snapshot_date, name, value AS new_value, true AS is_held
    FROM cells JOIN snapshot_days USING (entity, snapshot_date)
    WHERE previous_date IS NOT NULL
),
earlier AS (
    SELECT entity, entity_id, next_date AS snapshot_date, name, value AS old_value, true AS was_held
    FROM cells JOIN snapshot_days USING (entity, snapshot_date)
    WHERE next_date IS NOT NULL
)
SELECT
    entity,
    snapshot_date,
    entity_id,
    CASE WHEN was_held IS NULL THEN 'added' WHEN is_held IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    string_agg(name, ',' ORDER BY name) FILTER (was_held AND is_held) AS changed_columns
FROM later FULL JOIN earlier USING (entity, entity_id, snapshot_date, name)
WHERE was_held IS NULL OR is_held IS NULL OR old_value IS DISTINCT FROM new_value
GROUP BY ALL
