WITH judged AS (
    SELECT *, CASE
        WHEN order_date IS NULL THEN 'no_header'
        WHEN line_total IS NULL THEN 'no_total'
        WHEN currency_rate_id IS NOT NULL AND coalesce(average_rate, 0) <= 0 THEN 'no_rate'
    END AS problem
    FROM order_detail
    LEFT JOIN order_header USING (sales_order_id)
    LEFT JOIN currency_rate USING (currency_rate_id)
)
SELECT detail_id, sales_order_id, product_id, order_qty, line_total,
       order_date::DATE AS order_day, account_number,
       CASE
           WHEN order_date IS NULL THEN NULL
           WHEN currency_rate_id IS NULL THEN 'BASE'
           ELSE coalesce(currency_code, 'UNKNOWN')
       END AS currency_code,
       (CASE WHEN problem IS NULL THEN
           ((line_total::DECIMAL(38,4) * 100000000)::HUGEINT
               // (coalesce(average_rate, 1)::DECIMAL(38,4) * 10000)::HUGEINT)::DECIMAL(34,0) * 0.0001
       END)::DECIMAL(29,4) AS base_amount,
       problem
FROM judged
