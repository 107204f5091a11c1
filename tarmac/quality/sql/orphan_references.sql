SELECT link, missing_value, count(*) AS nb_rows
FROM (
    SELECT 'booking_flight', flight_id FROM fact_booking ANTI JOIN dim_flight USING (flight_id)
    UNION ALL
    SELECT 'booking_passenger', passenger_id
    FROM fact_booking ANTI JOIN dim_passenger USING (passenger_id)
    UNION ALL
    SELECT 'booking_airport', airport_id FROM fact_booking ANTI JOIN dim_airport USING (airport_id)
    UNION ALL
    SELECT 'booking_currency', currency FROM fact_booking ANTI JOIN dim_currency USING (currency)
    UNION ALL
    SELECT 'flight_origin', origin_airport_id
    FROM dim_flight ANTI JOIN dim_airport ON airport_id = origin_airport_id
    UNION ALL
    SELECT 'flight_destination', destination_airport_id
    FROM dim_flight ANTI JOIN dim_airport ON airport_id = destination_airport_id
) orphans(link, missing_value)
GROUP BY ALL
