SELECT
    airline,
    aircraft_type,
    grouping(airline, aircraft_type)::INTEGER AS total_level,
    count(*) AS nb_flights
FROM dim_flight
WHERE is_active
GROUP BY ROLLUP (airline, aircraft_type)
