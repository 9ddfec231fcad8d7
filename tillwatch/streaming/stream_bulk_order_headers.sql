SELECT detail_id, order_qty,
       sales_order_id, order_date, purchase_order_number, account_number, sub_total
FROM order_detail JOIN order_header USING (sales_order_id)
WHERE order_qty > 5
