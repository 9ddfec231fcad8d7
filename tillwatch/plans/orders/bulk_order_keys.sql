SELECT sales_order_id FROM order_detail WHERE order_qty > 5
