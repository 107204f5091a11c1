SELECT s.* EXCLUDE (snapshot_date), max(version) AS version, max(valid_from) AS valid_from
FROM flight_snapshots s
JOIN flight_history h ON h.flight_id = s.flight_id AND valid_from <= snapshot_date
WHERE snapshot_date = (SELECT max(snapshot_date) FROM flights WHERE snapshot_date <= '2025-09-15')
GROUP BY ALL
