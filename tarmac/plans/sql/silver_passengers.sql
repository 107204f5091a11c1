SELECT s.* EXCLUDE (snapshot_date), is_active, deleted_date, insert_timestamp, update_timestamp
FROM passenger_snapshots s
JOIN key_lifecycles
    ON entity = 'passengers' AND entity_id = passenger_id AND last_seen = snapshot_date
