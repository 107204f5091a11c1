WITH accepted AS (
    SELECT feed, snapshot_date
    FROM split_files f
    WHERE snapshot_date > ALL (SELECT k.snapshot_date FROM raw_keys k WHERE k.feed = f.feed)
    GROUP BY ALL
    HAVING bool_and(list_has_all(header, expected))
),
new_records AS (SELECT * FROM inbox_records JOIN accepted USING (feed, snapshot_date)),
new_flights AS (
    SELECT DISTINCT ON (flight_id) record['flight_id'] AS flight_id, record['airline'] AS airline
    FROM new_records
    WHERE feed = 'flights' AND flight_id IS NOT NULL
    ORDER BY snapshot_date DESC, record['flight_number'] NULLS FIRST, airline NULLS FIRST
),
all_flights AS (
    SELECT * FROM new_flights
    UNION ALL SELECT flight_id, airline FROM dim_flight ANTI JOIN new_flights USING (flight_id)
),
new_bookings AS (
    SELECT DISTINCT ON (booking_id) *
    FROM csv_scan ANTI JOIN fact_booking USING (booking_id)
    WHERE booking_id IS NOT NULL
        AND snapshot_date IN (SELECT snapshot_date FROM accepted WHERE feed = 'bookings')
    ORDER BY snapshot_date, passenger_id NULLS FIRST, flight_id NULLS FIRST, airport_id NULLS FIRST,
        seat_class NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, booking_date NULLS FIRST
),
all_bookings AS (
    SELECT flight_id, booking_date, amount_eur FROM fact_booking
    UNION ALL
    SELECT
        flight_id,
        CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND booking_date NOT LIKE '0000%' THEN try_cast(booking_date AS DATE) END,
        CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') AND isfinite(rate_to_eur)
            THEN round(amount::DECIMAL(22, 8) * rate_to_eur::DECIMAL(16, 12), 2)::DOUBLE END
    FROM new_bookings LEFT JOIN dim_currency USING (currency)
)
SELECT
    booking_date,
    airline,
    count(*) AS nb_bookings,
    sum(amount_eur::DECIMAL(18, 2))::DOUBLE AS revenue_eur,
    round(sum(round(amount_eur * 100)) / count(amount_eur)) / 100 AS avg_amount_eur
FROM all_bookings LEFT JOIN all_flights USING (flight_id)
GROUP BY ALL
