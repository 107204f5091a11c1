SELECT aged.*, coalesce(bracket, '65+') AS age_bracket
FROM (
    SELECT *, date_sub('year', birth_date, DATE '2025-09-30')::INTEGER AS age FROM silver_passengers
) aged
LEFT JOIN age_brackets ON age BETWEEN youngest AND oldest
