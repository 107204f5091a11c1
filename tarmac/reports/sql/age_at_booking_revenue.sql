SELECT
    coalesce(bracket, 'unknown') AS booking_bracket,
    age_bracket,
    count(*) AS nb_bookings,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur
FROM fact_booking
JOIN dim_passenger USING (passenger_id)
LEFT JOIN age_brackets
    ON year(booking_date) - year(birth_date)
        - (strftime(booking_date, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER
    BETWEEN youngest AND oldest
GROUP BY ALL
