WITH earlier AS (
    SELECT DISTINCT ON (flight_id) * EXCLUDE (snapshot_date)
    FROM flight_snapshots
    WHERE snapshot_date <= '2025-09-15'
    ORDER BY snapshot_date DESC
)
SELECT *
FROM silver_flights
SEMI JOIN (
    SELECT * EXCLUDE (is_active, deleted_date, insert_timestamp, update_timestamp)
    FROM silver_flights
    EXCEPT SELECT * FROM earlier
) USING (flight_id)
