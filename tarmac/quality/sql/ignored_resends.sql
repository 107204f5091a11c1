WITH cells AS (
    SELECT * FROM ranked_booking_rows
    UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (booking_id, snapshot_date, row_rank)))
    )
),
compared AS (
    SELECT
        booking_id,
        min(kept.snapshot_date) AS first_batch,
        max(ignored.snapshot_date) AS last_batch,
        count(DISTINCT ignored.row_rank) AS nb_ignored,
        count(DISTINCT ignored.row_rank) FILTER (ignored.value IS DISTINCT FROM kept.value)
            AS nb_differing,
        list(name) FILTER (ignored.value IS DISTINCT FROM kept.value) AS names
    FROM cells kept JOIN cells ignored USING (booking_id, name)
    WHERE kept.row_rank = 1 AND ignored.row_rank > 1
    GROUP BY ALL
)
SELECT
    * EXCLUDE (names),
    list_string_agg([
        name
        FOR name IN [
            'passenger_id', 'flight_id', 'airport_id', 'seat_class', 'amount', 'currency',
            'booking_date', 'booking_channel'
        ]
        IF list_contains(names, name)
    ]) AS differing_columns
FROM compared
