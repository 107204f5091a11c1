-- The first delivery of each export path in the inbox.
SELECT file_path, feed, snapshot_date, file_id, content, count(*) OVER path AS nb_deliveries
FROM (
    SELECT
        *,
        regexp_extract(file_path, 'airports|flights|passengers_en|passengers_fr|bookings') AS feed,
        regexp_replace(file_path, '(\.[0-9]+)?\.csv$', '') AS stem,
        try_cast(stem[-10:] AS DATE) AS named_date,
        coalesce(named_date, DATE '2025-08-31') AS snapshot_date
    FROM inbox_files
)
WHERE feed <> '' AND stem <> file_path
    AND stem IN ('init/' || feed, strftime(named_date, '%Y-%m/') || feed || '_' || named_date)
WINDOW path AS (PARTITION BY file_path)
QUALIFY row_number() OVER (path ORDER BY delivered_at, file_id) = 1
