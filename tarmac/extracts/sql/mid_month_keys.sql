-- The keys that each dimension's last snapshot up to 15 September holds.
SELECT entity, entity_id
FROM raw_keys JOIN snapshot_days USING (entity, snapshot_date)
WHERE snapshot_date <= '2025-09-15' AND coalesce(next_date > '2025-09-15', true)
