-- The well-formed records of the landed files, each as a map from header name to value.
SELECT
    file_path, feed, snapshot_date, map(header, [nullif(field, '') FOR field IN fields]) AS record
FROM (SELECT * EXCLUDE (records), unnest(records) AS fields FROM split_files)
WHERE list_has_all(header, expected) AND len(fields) = len(header)
