SELECT
    grouping(month, airline, seat_class, booking_channel)::INTEGER AS total_level,
    month,
    airline,
    seat_class,
    booking_channel,
    count(*) AS nb_bookings,
    count(DISTINCT passenger_id) AS nb_passengers,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur
FROM (SELECT *, left(booking_date::VARCHAR, 7) AS month FROM fact_booking)
LEFT JOIN dim_flight USING (flight_id)
GROUP BY CUBE (month, airline, seat_class, booking_channel)
HAVING nb_bookings > 0
