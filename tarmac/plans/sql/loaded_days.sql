-- The days on which each feed of a dimension has rows or a delivered file.
SELECT
    entity,
    snapshot_date,
    lag(snapshot_date) OVER in_order AS previous_date,
    lead(snapshot_date) OVER in_order AS next_date
FROM (
    SELECT entity, feed, snapshot_date FROM raw_keys
    UNION SELECT split_part(feed, '_', 1), feed, snapshot_date FROM export_deliveries
)
WHERE entity <> 'bookings'
GROUP BY entity, snapshot_date
HAVING count(*) = if(entity = 'passengers', 2, 1)
WINDOW in_order AS (PARTITION BY entity ORDER BY snapshot_date)
