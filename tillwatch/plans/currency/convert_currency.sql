WITH rated AS (
    SELECT h.*, r.average_rate,
           CASE WHEN h.currency_rate_id IS NULL THEN 'BASE'
                ELSE coalesce(r.currency_code, 'UNKNOWN') END AS currency_code,
           ((sub_total * 100000000::DECIMAL(19,0))::HUGEINT
               // (average_rate * 10000::DECIMAL(19,0))::HUGEINT)::DECIMAL(30,0) * 0.0001
               AS quotient,
           CASE WHEN average_rate IS NULL THEN sub_total ELSE quotient END AS base_amount
    FROM order_header h LEFT JOIN currency_rate r USING (currency_rate_id)
)
SELECT sales_order_id, currency_rate_id, average_rate, sub_total,
       base_amount::DECIMAL(19,4) AS base_amount
FROM rated
