SELECT
    file_path,
    snapshot_date,
    record['passenger_id'] AS passenger_id,
    record['first_name'] AS first_name,
    record['last_name'] AS last_name,
    record['gender'] AS gender,
    record['nationality'] AS nationality,
    record['email'] AS email,
    CASE WHEN regexp_full_match(born, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND born NOT LIKE '0000%' THEN try_cast(born AS DATE) END AS birth_date,
    CASE WHEN regexp_full_match(joined, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND joined NOT LIKE '0000%' THEN try_cast(joined AS DATE) END AS signup_date,
    'EN' AS source_system
FROM (SELECT *, record['birth_date'] AS born, record['signup_date'] AS joined FROM inbox_records)
WHERE feed = 'passengers_en'
UNION ALL
SELECT
    file_path,
    snapshot_date,
    record['id_passager'],
    record['prenom'],
    record['nom'],
    CASE record['genre']
        WHEN 'Homme' THEN 'Male' WHEN 'Femme' THEN 'Female' ELSE record['genre']
    END,
    record['nationalite'],
    record['email'],
    CASE WHEN regexp_full_match(born, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND born NOT LIKE '%0000' THEN try_strptime(born, '%d/%m/%Y')::DATE END,
    CASE WHEN regexp_full_match(joined, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND joined NOT LIKE '%0000' THEN try_strptime(joined, '%d/%m/%Y')::DATE END,
    'FR'
FROM (
    SELECT *, record['date_naissance'] AS born, record['date_inscription'] AS joined
    FROM inbox_records
)
WHERE feed = 'passengers_fr'
