SELECT
    seen.entity,
    entity_id,
    next_date IS NULL AS is_active,
    next_date AS deleted_date,
    first_seen::TIMESTAMP AS insert_timestamp,
    coalesce(next_date, last_seen)::TIMESTAMP AS update_timestamp
FROM (
    SELECT entity, entity_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
    FROM raw_keys JOIN loaded_days USING (entity, snapshot_date)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
) seen
JOIN loaded_days days ON days.entity = seen.entity AND days.snapshot_date = last_seen
