SELECT age_bracket, gender, count(*) AS nb_passengers
FROM dim_passenger
WHERE is_active
GROUP BY ALL
