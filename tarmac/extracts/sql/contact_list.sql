SELECT passenger_id, first_name, last_name, email, source_system
FROM dim_passenger
WHERE is_active AND email IS NOT NULL
