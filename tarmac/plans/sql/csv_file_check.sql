SELECT
    file_path,
    feed,
    CASE
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN len(records) = 0 THEN 'empty'
        WHEN len(ragged) > 0 THEN 'ragged'
        ELSE 'ok'
    END AS status,
    if(len(missing) > 0, array_to_string(list_sort(missing), ','), NULL) AS missing_columns,
    if(len(extra) > 0, array_to_string(list_sort(extra), ','), NULL) AS extra_columns,
    len(records) AS nb_records,
    len(ragged) AS nb_ragged
FROM (
    SELECT
        *,
        [name FOR name IN expected IF NOT list_contains(header, name)] AS missing,
        list_distinct([name FOR name IN header IF NOT list_contains(expected, name)]) AS extra,
        [record FOR record IN records IF len(record) <> len(header)] AS ragged
    FROM split_files
)
