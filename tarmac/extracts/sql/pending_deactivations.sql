SELECT * EXCLUDE (last_seen)
FROM key_lifecycles SEMI JOIN mid_month_keys USING (entity, entity_id)
WHERE NOT is_active
