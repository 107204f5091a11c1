WITH latest AS (SELECT max(snapshot_date) AS day FROM raw_keys),
held_before AS (
    SELECT k.entity, k.entity_id
    FROM raw_keys k
    JOIN snapshot_days d ON d.entity = k.entity AND d.previous_date = k.snapshot_date
    WHERE d.snapshot_date = (SELECT day FROM latest)
)
SELECT
    entity,
    entity_id,
    CASE
        WHEN insert_timestamp = (SELECT day FROM latest) THEN 'inserted'
        WHEN entity = 'bookings' THEN 'ignored'
        WHEN NOT is_active THEN 'deactivated'
        WHEN (entity, entity_id) IN (SELECT (entity, entity_id) FROM held_before) THEN 'updated'
        ELSE 'reactivated'
    END AS action,
    insert_timestamp,
    update_timestamp
FROM stored_keys
WHERE update_timestamp = (SELECT day FROM latest) OR entity = 'bookings' AND entity_id IN (
    SELECT booking_id FROM bookings WHERE snapshot_date = (SELECT day FROM latest)
)
