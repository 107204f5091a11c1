SELECT feed, snapshot_date, column_name, raw_value, count(*) AS nb_rows
FROM raw_values
WHERE raw_value <> '' AND NOT CASE
    WHEN column_name IN ('flight_date', 'birth_date', 'signup_date', 'booking_date')
        THEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND coalesce(year(try_cast(raw_value AS DATE)), 0) > 0
    WHEN column_name IN ('date_naissance', 'date_inscription')
        THEN regexp_full_match(raw_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND coalesce(year(try_strptime(raw_value, '%d/%m/%Y')), 0) > 0
    WHEN column_name IN ('departure_time', 'arrival_time')
        THEN regexp_full_match(raw_value, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
    WHEN column_name = 'amount' THEN regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')
END
GROUP BY ALL
