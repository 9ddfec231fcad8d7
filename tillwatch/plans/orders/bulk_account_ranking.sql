WITH rated AS (
    SELECT h.*, r.average_rate,
           CASE WHEN h.currency_rate_id IS NULL THEN 'BASE'
                ELSE coalesce(r.currency_code, 'UNKNOWN') END AS currency_code,
           ((sub_total * 100000000::DECIMAL(19,0))::HUGEINT
               // (average_rate * 10000::DECIMAL(19,0))::HUGEINT)::DECIMAL(30,0) * 0.0001
               AS quotient,
           CASE WHEN average_rate IS NULL THEN sub_total ELSE quotient END AS base_amount
    FROM order_header h LEFT JOIN currency_rate r USING (currency_rate_id)
), bulk AS (
    SELECT sales_order_id, count(*) AS line_count, sum(order_qty) AS quantity
    FROM order_detail WHERE order_qty > 5 GROUP BY sales_order_id
)
SELECT account_number, count(*) AS bulk_orders, sum(line_count)::BIGINT AS bulk_lines,
       sum(quantity)::BIGINT AS bulk_qty,
       coalesce(sum(base_amount), 0)::DECIMAL(29,4) AS base_total,
       rank() OVER (ORDER BY base_total DESC) AS account_rank
FROM rated JOIN bulk USING (sales_order_id)
GROUP BY account_number
