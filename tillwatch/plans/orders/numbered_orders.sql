SELECT sales_order_id, order_date,
       row_number() OVER (ORDER BY order_date, sales_order_id) AS order_no
FROM order_header
