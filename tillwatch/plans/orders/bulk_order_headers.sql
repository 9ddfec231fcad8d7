SELECT sales_order_id, order_date, purchase_order_number, account_number, sub_total
FROM order_header JOIN order_detail USING (sales_order_id)
WHERE order_qty > 5
