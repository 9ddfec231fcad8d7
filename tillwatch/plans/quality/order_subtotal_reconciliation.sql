WITH orders AS (
    SELECT sales_order_id, count(order_date) > 0 AS has_header, min(sub_total) AS sub_total,
           count(detail_id) AS line_count, sum(line_total)::DECIMAL(29,4) AS lines_total
    FROM order_header FULL JOIN order_detail USING (sales_order_id)
    GROUP BY sales_order_id
)
SELECT sales_order_id,
       CASE WHEN NOT has_header THEN 'no_header'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN sub_total - lines_total IS NULL THEN 'null_amount'
            WHEN sub_total != lines_total THEN 'mismatch' END AS finding,
       sub_total, line_count, lines_total, (sub_total - lines_total)::DECIMAL(29,4) AS difference
FROM orders
WHERE finding IS NOT NULL
