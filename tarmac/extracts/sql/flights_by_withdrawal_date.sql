SELECT deleted_date, count(*) AS nb_flights FROM dim_flight GROUP BY ALL
