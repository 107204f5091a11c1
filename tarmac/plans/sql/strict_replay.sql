WITH entities AS (
    SELECT unnest(['airports', 'flights', 'passengers', 'bookings']) AS entity,
        unnest(range(4)) AS turn
),
batches AS (
    SELECT entity, snapshot_date FROM snapshot_days
    UNION SELECT 'bookings', snapshot_date FROM bookings
),
first_bad AS (
    SELECT entity, snapshot_date, turn
    FROM (
        SELECT split_part(feed, '_', 1) AS entity, snapshot_date FROM typed_table
        UNION SELECT entity, snapshot_date FROM key_violations
        WHERE violation IN ('null_key', 'both_feeds')
    )
    JOIN batches USING (entity, snapshot_date)
    JOIN entities USING (entity)
    ORDER BY snapshot_date, turn
    LIMIT 1
),
applied AS (
    SELECT entity, snapshot_date, max(snapshot_date) OVER (PARTITION BY entity) AS last_date
    FROM batches b JOIN entities e USING (entity)
    WHERE NOT EXISTS (
        SELECT * FROM first_bad f WHERE (f.snapshot_date, f.turn) <= (b.snapshot_date, e.turn)
    )
)
SELECT
    entity,
    max(last_date) AS last_loaded_date,
    count(DISTINCT entity_id) AS nb_rows,
    if(
        entity = 'bookings',
        0,
        nb_rows - count(DISTINCT entity_id) FILTER (snapshot_date = last_date)
    ) AS nb_inactive,
    (SELECT snapshot_date FROM first_bad f WHERE f.entity = e.entity) AS failed_date
FROM entities e
LEFT JOIN applied USING (entity)
LEFT JOIN raw_keys USING (entity, snapshot_date)
GROUP BY entity
