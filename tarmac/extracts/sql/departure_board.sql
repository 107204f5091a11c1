SELECT * EXCLUDE (is_active) FROM flight_schedule WHERE is_active
