SELECT s.* EXCLUDE (snapshot_date), is_active, deleted_date, insert_timestamp, update_timestamp
FROM airport_snapshots s
JOIN key_lifecycles ON entity = 'airports' AND entity_id = airport_id AND last_seen = snapshot_date
