SELECT product_id, sum(order_qty)::BIGINT AS order_qty, sum(line_total)::DECIMAL(29,4) AS line_total
FROM order_detail
GROUP BY product_id
ORDER BY 3 DESC NULLS LAST, product_id
