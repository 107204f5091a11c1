SELECT * FROM silver_bookings WHERE insert_timestamp > '2025-09-15'
