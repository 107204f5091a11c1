-- Each landed file as its header, its records as lists of fields, and the names its feed expects.
WITH expected AS (
    SELECT feed, list(DISTINCT column_name) AS expected FROM raw_values GROUP BY feed
),
parsed AS (
    SELECT
        file_path,
        feed,
        snapshot_date,
        [
            [
                if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
            )
        ] AS lines
    FROM landed_files
)
SELECT * EXCLUDE (lines), coalesce(lines[1], []) AS header, lines[2:] AS records
FROM parsed JOIN expected USING (feed)
