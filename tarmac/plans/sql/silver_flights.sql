SELECT s.* EXCLUDE (snapshot_date), is_active, deleted_date, insert_timestamp, update_timestamp
FROM flight_snapshots s
JOIN key_lifecycles ON entity = 'flights' AND entity_id = flight_id AND last_seen = snapshot_date
