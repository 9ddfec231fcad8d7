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
SELECT currency_code, count(*) AS order_count,
       sum(if(currency_rate_id IS NULL, sub_total, quotient))::DECIMAL(29,4) AS inline_total,
       sum(base_amount)::DECIMAL(29,4) AS function_total,
       count(*) FILTER (unrated) AS unrated_orders,
       (sum(sub_total) FILTER (unrated))::DECIMAL(29,4) AS unrated_amount
FROM (SELECT *, currency_rate_id IS NOT NULL AND average_rate IS NULL AS unrated FROM rated)
GROUP BY currency_code
