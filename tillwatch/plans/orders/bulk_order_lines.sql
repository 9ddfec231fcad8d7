SELECT * FROM order_detail WHERE order_qty > 5
