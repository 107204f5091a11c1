SELECT
    nullif(COLUMNS(* EXCLUDE (birth_date, signup_date, snapshot_date)), ''),
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND birth_date NOT LIKE '0000%' THEN try_cast(birth_date AS DATE) END AS birth_date,
    CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND signup_date NOT LIKE '0000%' THEN try_cast(signup_date AS DATE) END AS signup_date,
    'EN' AS source_system,
    snapshot_date
FROM passengers_en
UNION ALL
SELECT
    nullif(id_passager, ''),
    nullif(prenom, ''),
    nullif(nom, ''),
    CASE genre WHEN 'Homme' THEN 'Male' WHEN 'Femme' THEN 'Female' ELSE nullif(genre, '') END,
    nullif(nationalite, ''),
    nullif(email, ''),
    CASE WHEN regexp_full_match(date_naissance, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND date_naissance NOT LIKE '%0000' THEN try_strptime(date_naissance, '%d/%m/%Y')::DATE END,
    CASE WHEN regexp_full_match(date_inscription, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND date_inscription NOT LIKE '%0000'
        THEN try_strptime(date_inscription, '%d/%m/%Y')::DATE END,
    'FR',
    snapshot_date
FROM passengers_fr
