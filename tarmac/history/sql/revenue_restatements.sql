WITH reportable AS (
    SELECT booking_date, flight_id, amount_eur, insert_timestamp > booking_date AS is_late
    FROM fact_booking
    WHERE booking_date IN (SELECT snapshot_date FROM bookings)
),
entries AS (
    SELECT b.*, airline, false AS is_final
    FROM reportable b
    ASOF LEFT JOIN flight_snapshots f ON f.flight_id = b.flight_id AND booking_date >= snapshot_date
    WHERE NOT is_late
    UNION ALL
    SELECT b.*, airline, true FROM reportable b LEFT JOIN dim_flight USING (flight_id)
)
SELECT
    booking_date,
    airline,
    count(*) FILTER (NOT is_final) AS reported_bookings,
    coalesce(sum(amount_eur::DECIMAL(18, 2)) FILTER (NOT is_final), 0)::DOUBLE
        AS reported_revenue_eur,
    count(*) FILTER (is_final) AS final_bookings,
    coalesce(sum(amount_eur::DECIMAL(18, 2)) FILTER (is_final), 0)::DOUBLE AS final_revenue_eur,
    count(*) FILTER (is_late) AS nb_late
FROM entries
GROUP BY booking_date, airline
HAVING reported_bookings <> final_bookings OR reported_revenue_eur <> final_revenue_eur
