SELECT * EXCLUDE (last_seen)
FROM key_lifecycles ANTI JOIN mid_month_keys USING (entity, entity_id)
WHERE is_active AND insert_timestamp <= '2025-09-15'
