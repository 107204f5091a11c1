WITH sizes AS (SELECT feed, snapshot_date, count(*) AS nb_records FROM raw_keys GROUP BY ALL),
defects AS (
    SELECT feed, snapshot_date, 'missing_key' AS reason, count(*) AS nb_defects
    FROM raw_keys
    WHERE entity_id IS NULL
    GROUP BY ALL
    UNION ALL
    SELECT feed, snapshot_date, 'unreadable_value', sum(nb_rows)::BIGINT
    FROM typed_table
    GROUP BY ALL
)
SELECT *, 1000 * nb_defects / nb_records AS per_thousand
FROM defects JOIN sizes USING (feed, snapshot_date)
