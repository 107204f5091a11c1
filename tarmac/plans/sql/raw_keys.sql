-- The key of every raw row of the five feeds.
SELECT split_part(feed, '_', 1) AS entity, feed, nullif(id, '') AS entity_id, snapshot_date
FROM (
    SELECT 'airports' AS feed, airport_id AS id, snapshot_date FROM airports
    UNION ALL SELECT 'flights', flight_id, snapshot_date FROM flights
    UNION ALL SELECT 'passengers_en', passenger_id, snapshot_date FROM passengers_en
    UNION ALL SELECT 'passengers_fr', id_passager, snapshot_date FROM passengers_fr
    UNION ALL SELECT 'bookings', booking_id, snapshot_date FROM bookings
)
