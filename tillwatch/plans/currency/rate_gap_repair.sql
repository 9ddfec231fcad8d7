WITH substitutes AS (
    SELECT blank.currency_rate_id, blank.currency_code, used.currency_rate_id AS used_rate_id,
           used.average_rate AS used_rate, (blank.rate_date - used.rate_date)::INTEGER AS age_days
    FROM currency_rate blank
    LEFT JOIN currency_rate used ON used.currency_code = blank.currency_code
        AND used.rate_date < blank.rate_date AND used.average_rate > 0
    WHERE blank.average_rate IS NULL
    QUALIFY row_number() OVER (PARTITION BY blank.currency_rate_id
        ORDER BY used.rate_date DESC, used.currency_rate_id DESC) = 1
)
SELECT sales_order_id, currency_code, used_rate_id, used_rate, age_days,
       (((sub_total * 100000000::DECIMAL(19,0))::HUGEINT
            // (used_rate * 10000::DECIMAL(19,0))::HUGEINT)::DECIMAL(30,0) * 0.0001
       )::DECIMAL(19,4) AS base_amount
FROM order_header JOIN substitutes USING (currency_rate_id)
