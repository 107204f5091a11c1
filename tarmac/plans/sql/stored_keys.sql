-- The state and audit timestamps of every key in the four silver tables.
SELECT entity, entity_id, is_active, insert_timestamp, update_timestamp FROM key_lifecycles
UNION ALL
SELECT 'bookings', booking_id, true, insert_timestamp, update_timestamp FROM silver_bookings
