SELECT
    entity,
    insert_timestamp::DATE AS inserted_on,
    count(*) AS nb_rows,
    count(*) FILTER (NOT is_active) AS nb_inactive,
    max(update_timestamp) AS last_update
FROM stored_keys
GROUP BY ALL
