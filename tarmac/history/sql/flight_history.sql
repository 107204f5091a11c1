WITH compared AS (
    SELECT
        s.*,
        next_date,
        (
            flight_number, airline, origin_airport_id, destination_airport_id, flight_date,
            departure_time, arrival_time, aircraft_type
        ) AS attributes,
        (previous_date, attributes) IS DISTINCT FROM lag((snapshot_date, attributes)) OVER (
            PARTITION BY flight_id ORDER BY snapshot_date
        ) AS is_new
    FROM flight_snapshots s JOIN snapshot_days USING (snapshot_date)
    WHERE entity = 'flights'
),
numbered AS (
    SELECT
        * EXCLUDE (attributes, is_new),
        count_if(is_new) OVER (PARTITION BY flight_id ORDER BY snapshot_date)::INTEGER AS version
    FROM compared
)
SELECT
    * EXCLUDE (snapshot_date, next_date),
    min(snapshot_date) AS valid_from,
    arg_max_null(next_date, snapshot_date) AS valid_to,
    bool_or(next_date IS NULL) AS is_current
FROM numbered
GROUP BY ALL
