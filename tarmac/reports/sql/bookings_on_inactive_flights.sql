SELECT
    flight_id,
    airline,
    deleted_date,
    count(booking_id) AS nb_bookings,
    count(DISTINCT passenger_id) AS nb_passengers,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur,
    count(*) FILTER (booking_date >= deleted_date) AS nb_booked_after
FROM dim_flight LEFT JOIN fact_booking USING (flight_id)
WHERE NOT is_active
GROUP BY ALL
