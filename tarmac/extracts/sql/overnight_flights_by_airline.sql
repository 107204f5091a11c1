SELECT airline, count(*) AS nb_flights, count(*) FILTER (is_overnight) AS nb_overnight
FROM dim_flight
WHERE is_active
GROUP BY ALL
