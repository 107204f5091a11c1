-- The deliveries whose path names an export.
SELECT *
FROM (
    SELECT
        *,
        regexp_extract(file_path, 'airports|flights|passengers_en|passengers_fr|bookings') AS feed,
        try_cast(file_path[-14:-5] AS DATE) AS named_date,
        coalesce(named_date, DATE '2025-08-31') AS snapshot_date
    FROM deliveries
)
WHERE feed <> '' AND file_path IN (
    'init/' || feed || '.csv', strftime(named_date, '%Y-%m/') || feed || '_' || named_date || '.csv'
)
