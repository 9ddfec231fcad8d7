SELECT sales_order_id, order_date, ship_date, ship_date - INTERVAL 36 HOUR AS due_by
FROM order_header
WHERE order_date > due_by
