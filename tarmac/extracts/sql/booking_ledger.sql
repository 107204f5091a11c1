SELECT booking_id, booking_date, amount, currency, amount_eur FROM fact_booking
