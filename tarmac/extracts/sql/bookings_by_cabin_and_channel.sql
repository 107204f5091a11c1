SELECT seat_class, booking_channel, count(*) AS nb_bookings FROM silver_bookings GROUP BY ALL
