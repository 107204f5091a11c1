WITH judged AS (
    SELECT
        delivery_id,
        snapshot_date,
        max(snapshot_date) OVER earlier AS applied_before,
        greatest(snapshot_date, applied_before) AS newest,
        CASE
            WHEN snapshot_date < applied_before THEN 'refused'
            WHEN snapshot_date = applied_before THEN 'repeated'
            ELSE 'applied'
        END AS outcome
    FROM export_deliveries
    WHERE feed = 'flights'
    WINDOW earlier AS (
        ORDER BY delivered_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
applied_rows AS (
    SELECT flight_id, snapshot_date AS day
    FROM flight_snapshots
    WHERE snapshot_date IN (SELECT snapshot_date FROM judged WHERE outcome = 'applied')
)
SELECT
    delivery_id,
    snapshot_date,
    outcome,
    count(DISTINCT flight_id) AS nb_rows,
    count(*) FILTER (day = newest) AS nb_active
FROM judged LEFT JOIN applied_rows ON day <= newest
GROUP BY ALL
