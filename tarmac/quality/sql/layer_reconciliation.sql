WITH raw AS (
    SELECT
        b.snapshot_date,
        count(*) AS nb_raw,
        count(*) FILTER (s.booking_id IS NULL) AS nb_keyless,
        count(*) FILTER (insert_timestamp < b.snapshot_date) AS nb_resent,
        count(*) FILTER (insert_timestamp = b.snapshot_date) AS nb_first
    FROM bookings b LEFT JOIN silver_bookings s ON s.booking_id = b.booking_id
    GROUP BY ALL
)
SELECT
    snapshot_date,
    nb_raw,
    nb_keyless,
    nb_resent,
    nb_first - count(booking_id) AS nb_repeated,
    count(booking_id) AS nb_loaded,
    count(booking_id) - count(amount_eur) AS nb_unpriced,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur
FROM raw LEFT JOIN fact_booking ON insert_timestamp = snapshot_date
GROUP BY snapshot_date, nb_raw, nb_keyless, nb_resent, nb_first
