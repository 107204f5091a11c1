SELECT passenger_id, is_active, insert_timestamp, update_timestamp FROM dim_passenger
