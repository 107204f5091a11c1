WITH batches AS (
    SELECT
        feed,
        snapshot_date,
        list_distinct(list(entity_id)) AS ids,
        lag(snapshot_date) OVER in_order AS previous_date,
        lag(ids) OVER in_order AS previous_ids
    FROM raw_keys
    GROUP BY feed, snapshot_date
    WINDOW in_order AS (PARTITION BY feed ORDER BY snapshot_date)
)
SELECT
    feed,
    snapshot_date,
    previous_date,
    len(ids) + len(previous_ids) - len(list_distinct(ids || previous_ids)) AS nb_kept,
    len(ids) - nb_kept AS nb_new,
    len(previous_ids) - nb_kept AS nb_gone,
    if(nb_kept > nb_gone, 'snapshot', 'events') AS looks_like
FROM batches
WHERE previous_date IS NOT NULL
