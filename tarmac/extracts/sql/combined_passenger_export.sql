SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''), 'EN' AS source_system, snapshot_date
FROM passengers_en
UNION ALL
SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''), 'FR', snapshot_date
FROM passengers_fr
