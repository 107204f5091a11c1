SELECT * FROM booking_ledger WHERE year(booking_date) = 2025 AND month(booking_date) = 9
