WITH departures AS (
    SELECT
        flight_id,
        snapshot_date,
        date_trunc('minute', flight_date + departure_time::TIME) AS new_departure,
        lag(new_departure) OVER (PARTITION BY flight_id ORDER BY snapshot_date) AS old_departure
    FROM flight_snapshots
    WHERE new_departure IS NOT NULL
)
SELECT
    flight_id,
    snapshot_date,
    old_departure,
    new_departure,
    date_sub('minute', old_departure, new_departure) AS shift_min,
    row_number() OVER (PARTITION BY flight_id ORDER BY snapshot_date)::INTEGER AS alert_number
FROM departures
WHERE old_departure <> new_departure
