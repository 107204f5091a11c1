WITH matched AS (
    SELECT booking_id, amount, amount_eur, rate_date, rate_to_eur
    FROM fact_booking b
    LEFT JOIN (SELECT * FROM daily_rates WHERE rate_to_eur > 0 AND isfinite(rate_to_eur)) r
        ON r.currency = b.currency AND rate_date <= booking_date
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY rate_date DESC, published_at DESC, rate_to_eur DESC
    ) = 1
)
SELECT
    booking_id,
    rate_date,
    rate_to_eur,
    round(amount::DECIMAL(22, 8) * rate_to_eur::DECIMAL(16, 12), 2)::DECIMAL(18, 2)::DOUBLE
        AS dated_amount_eur,
    round(dated_amount_eur - amount_eur, 2) AS difference_eur
FROM matched
