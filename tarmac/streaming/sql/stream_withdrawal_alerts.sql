SELECT
    booking_id,
    flight_id,
    deleted_date,
    greatest(deleted_date, insert_timestamp::DATE) AS alert_date
FROM silver_bookings JOIN absence_spells ON entity = 'flights' AND entity_id = flight_id
WHERE returned_date IS NULL OR returned_date > insert_timestamp
