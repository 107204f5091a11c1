SELECT airline, count(*) AS nb_bookings, sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur
FROM fact_booking JOIN dim_flight USING (flight_id)
GROUP BY airline
QUALIFY row_number() OVER (ORDER BY revenue_eur DESC NULLS LAST, airline NULLS LAST) <= 10
