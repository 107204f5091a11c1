WITH compared AS (
    SELECT
        s.*,
        next_date,
        (
            first_name, last_name, gender, nationality, email, birth_date, signup_date,
            source_system
        ) AS attributes,
        (previous_date, attributes) IS DISTINCT FROM lag((snapshot_date, attributes)) OVER (
            PARTITION BY passenger_id ORDER BY snapshot_date
        ) AS is_new
    FROM passenger_snapshots s JOIN snapshot_days USING (snapshot_date)
    WHERE entity = 'passengers'
),
numbered AS (
    SELECT
        * EXCLUDE (attributes, is_new),
        count_if(is_new) OVER (PARTITION BY passenger_id ORDER BY snapshot_date)::INTEGER AS version
    FROM compared
)
SELECT
    * EXCLUDE (snapshot_date, next_date),
    min(snapshot_date) AS valid_from,
    arg_max_null(next_date, snapshot_date) AS valid_to,
    bool_or(next_date IS NULL) AS is_current
FROM numbered
GROUP BY ALL
