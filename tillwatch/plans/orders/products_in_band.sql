SELECT product_id, count(*) AS line_count
FROM order_detail
WHERE unit_price BETWEEN 100 AND 12500
GROUP BY product_id
