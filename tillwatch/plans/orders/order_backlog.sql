SELECT sales_order_id, order_date, TIMESTAMP '2024-01-01' AS as_of,
       (as_of::DATE - order_date::DATE)::INTEGER AS age_days
FROM order_header
WHERE order_date <= as_of AND (ship_date IS NULL OR ship_date > as_of)
