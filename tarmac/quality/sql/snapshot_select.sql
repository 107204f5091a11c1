WITH expected AS (
    SELECT feed, DATE '2025-08-31' + unnest(range(31))::INTEGER AS snapshot_date
    FROM unnest(['airports', 'flights', 'passengers_en', 'passengers_fr', 'bookings']) feeds(feed)
),
batches AS (
    SELECT
        feed,
        snapshot_date,
        if(
            snapshot_date = '2025-08-31',
            'init/' || feed,
            strftime(snapshot_date, '%Y-%m/') || feed || '_' || snapshot_date
        ) || '.csv' AS file_path,
        count(entity) AS nb_rows
    FROM expected FULL JOIN raw_keys USING (feed, snapshot_date)
    GROUP BY ALL
)
SELECT
    feed,
    snapshot_date,
    file_path,
    nb_rows,
    min(delivered_at) AS first_delivered_at,
    CASE WHEN nb_rows > 0 THEN 'ready' WHEN count(delivered_at) > 0 THEN 'empty' ELSE 'missing' END
        AS status
FROM batches LEFT JOIN deliveries USING (file_path)
GROUP BY feed, snapshot_date, file_path, nb_rows
