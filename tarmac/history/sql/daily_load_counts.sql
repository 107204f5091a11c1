WITH key_days AS (
    SELECT entity, entity_id, list(DISTINCT snapshot_date) AS days, min(snapshot_date) AS first_day
    FROM raw_keys JOIN loaded_days USING (entity, snapshot_date)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
),
states AS (
    SELECT
        entity,
        snapshot_date,
        first_day,
        list_contains(days, snapshot_date) AS is_held,
        coalesce(list_contains(days, previous_date), false) AS was_held
    FROM loaded_days LEFT JOIN key_days USING (entity)
)
SELECT
    entity,
    snapshot_date,
    count(*) FILTER (first_day = snapshot_date) AS nb_inserted,
    count(*) FILTER (is_held AND was_held) AS nb_updated,
    count(*) FILTER (is_held AND NOT was_held AND first_day < snapshot_date) AS nb_reactivated,
    count(*) FILTER (was_held AND NOT is_held) AS nb_deactivated,
    count(*) FILTER (is_held) AS nb_active,
    count(*) FILTER (first_day <= snapshot_date) AS nb_rows
FROM states
GROUP BY ALL
