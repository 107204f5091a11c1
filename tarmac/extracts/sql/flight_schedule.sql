SELECT
    flight_id, flight_number, origin_airport_id, destination_airport_id, flight_date,
    departure_time, arrival_time, is_active
FROM dim_flight
