-- One row per airport and snapshot.
SELECT DISTINCT nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''), snapshot_date
FROM airports
WHERE airport_id <> ''
