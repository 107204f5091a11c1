SELECT
    'EN' AS source_system,
    nullif(gender, '') AS exported_as,
    nullif(gender, '') AS gender,
    count(*) AS nb_rows
FROM passengers_en
GROUP BY ALL
UNION ALL
SELECT
    'FR',
    nullif(genre, ''),
    CASE genre WHEN 'Homme' THEN 'Male' WHEN 'Femme' THEN 'Female' ELSE nullif(genre, '') END,
    count(*)
FROM passengers_fr
GROUP BY ALL
