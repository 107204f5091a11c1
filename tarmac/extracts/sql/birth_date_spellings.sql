SELECT
    'EN' AS source_system,
    nullif(birth_date, '') AS exported_as,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND birth_date NOT LIKE '0000%' THEN try_cast(birth_date AS DATE) END AS birth_date,
    count(*) AS nb_rows
FROM passengers_en
GROUP BY ALL
UNION ALL
SELECT
    'FR',
    nullif(date_naissance, ''),
    CASE WHEN regexp_full_match(date_naissance, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND date_naissance NOT LIKE '%0000' THEN try_strptime(date_naissance, '%d/%m/%Y')::DATE END,
    count(*)
FROM passengers_fr
GROUP BY ALL
