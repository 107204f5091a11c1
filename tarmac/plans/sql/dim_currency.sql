SELECT currency, rate_to_eur FROM stored_rates
UNION ALL
SELECT currency, rate::DOUBLE
FROM (VALUES ('EUR', 1.0), ('USD', 0.92), ('GBP', 1.16)) defaults(currency, rate)
WHERE currency NOT IN (SELECT currency FROM stored_rates)
