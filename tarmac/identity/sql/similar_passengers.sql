-- DuckDB measures edits in bytes, so each character of a pair is first mapped to a single byte.
WITH named AS (
    SELECT
        passenger_id,
        source_system,
        birth_date,
        string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS letters
    FROM silver_passengers
),
pairs AS (
    SELECT a, b, list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b ON a.birth_date = b.birth_date AND a.passenger_id < b.passenger_id
)
SELECT
    a.passenger_id AS passenger_a,
    b.passenger_id AS passenger_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], '')
    )::INTEGER AS distance,
    a.source_system <> b.source_system AS cross_system
FROM pairs
WHERE distance <= 2
