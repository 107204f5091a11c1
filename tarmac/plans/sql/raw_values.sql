-- Every value of every raw row of the five feeds.
SELECT 'airports' AS feed, * FROM airports
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
UNION ALL
SELECT 'flights', * FROM flights
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
UNION ALL
SELECT 'passengers_en', * FROM passengers_en
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
UNION ALL
SELECT 'passengers_fr', * FROM passengers_fr
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
UNION ALL
SELECT 'bookings', * FROM bookings
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
