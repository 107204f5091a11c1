SELECT snapshot_date, count(nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''))
FROM (SELECT * FROM passengers_en UNION ALL SELECT * FROM passengers_fr)
GROUP BY snapshot_date
