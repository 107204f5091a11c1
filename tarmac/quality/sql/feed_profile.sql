WITH counts AS (
    SELECT feed, column_name, nullif(raw_value, '') AS value, count(*) AS n
    FROM raw_values
    GROUP BY ALL
)
SELECT
    feed,
    column_name,
    sum(n)::BIGINT AS nb_rows,
    coalesce(max(n) FILTER (value IS NULL), 0) AS nb_missing,
    count(value) AS nb_distinct,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
