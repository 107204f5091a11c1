WITH used_keys AS (
    SELECT
        insert_timestamp::DATE AS snapshot_date,
        unnest(['flights', 'passengers', 'airports']) AS entity,
        unnest([flight_id, passenger_id, airport_id]) AS entity_id
    FROM silver_bookings
)
SELECT
    entity,
    snapshot_date,
    count(*) AS nb_bookings,
    count(*) FILTER (insert_timestamp > snapshot_date) AS nb_early,
    count(*) FILTER (insert_timestamp IS NULL) AS nb_unresolved,
    max(insert_timestamp::DATE - snapshot_date) FILTER (insert_timestamp > snapshot_date)::INTEGER
        AS max_wait_days
FROM used_keys LEFT JOIN key_lifecycles USING (entity, entity_id)
GROUP BY ALL
