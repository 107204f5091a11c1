SELECT
    *,
    (hour(arrival_time::TIME) - hour(departure_time::TIME)) * 60
        + minute(arrival_time::TIME) - minute(departure_time::TIME)
        + 1440 * (departure_time > arrival_time)::INTEGER AS flight_duration_min,
    departure_time > arrival_time AS is_overnight
FROM silver_flights
