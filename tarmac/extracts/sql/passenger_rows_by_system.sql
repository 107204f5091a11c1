SELECT source_system, snapshot_date, count(*) AS nb_rows FROM conform_passengers GROUP BY ALL
