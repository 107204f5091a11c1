SELECT
    file_path,
    feed,
    snapshot_date,
    file_id,
    strlen(content) AS nb_bytes,
    sha256(content) AS sha256,
    nb_deliveries
FROM landed_files
