WITH sightings AS (
    SELECT
        entity,
        entity_id,
        next_date AS deleted_date,
        lead(snapshot_date) OVER (PARTITION BY entity, entity_id ORDER BY snapshot_date)
            AS returned_date
    FROM (SELECT DISTINCT entity, entity_id, snapshot_date FROM raw_keys WHERE entity_id NOTNULL)
    JOIN snapshot_days USING (entity, snapshot_date)
)
SELECT s.*, count(*) AS nb_snapshots_missed
FROM sightings s
JOIN snapshot_days d
    ON d.entity = s.entity
    AND d.snapshot_date >= deleted_date
    AND d.snapshot_date < coalesce(returned_date, 'infinity')
GROUP BY ALL
