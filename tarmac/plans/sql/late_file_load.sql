WITH arrivals AS (
    SELECT feed, snapshot_date, min({'time': delivered_at, 'id': delivery_id}) AS arrival
    FROM export_deliveries
    GROUP BY ALL
),
runs AS (
    SELECT split_part(feed, '_', 1) AS entity, snapshot_date, max(arrival) AS run
    FROM arrivals
    GROUP BY entity, snapshot_date
    HAVING count(*) = if(entity = 'passengers', 2, 1)
),
applied AS (
    SELECT *, lead(snapshot_date) OVER in_order AS next_date, lead(run) OVER in_order AS next_run
    FROM (
        SELECT * FROM runs
        WHERE entity <> 'bookings'
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entity ORDER BY run)
    )
    WINDOW in_order AS (PARTITION BY entity ORDER BY snapshot_date)
),
first_bookings AS (
    SELECT DISTINCT ON (booking_id) booking_id, amount, currency, run
    FROM ranked_booking_rows JOIN runs USING (snapshot_date)
    WHERE entity = 'bookings'
    ORDER BY run, row_rank
)
SELECT
    entity,
    entity_id,
    next_date IS NULL AS is_active,
    next_date AS deleted_date,
    NULL::DOUBLE AS amount_eur,
    first_run.time AS insert_timestamp,
    coalesce(next_run.time, run.time) AS update_timestamp
FROM (
    SELECT entity, entity_id, min(run) AS first_run, max(snapshot_date) AS snapshot_date
    FROM raw_keys JOIN applied USING (entity, snapshot_date)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
)
JOIN applied USING (entity, snapshot_date)
UNION ALL
SELECT
    'bookings', booking_id, NULL, NULL,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') AND isfinite(rate_to_eur)
        THEN round(amount::DECIMAL(22, 8) * rate_to_eur::DECIMAL(16, 12), 2)::DOUBLE END,
    run.time, run.time
FROM first_bookings LEFT JOIN dim_currency USING (currency)
