SELECT d.*, order_date, account_number FROM order_detail d JOIN order_header USING (sales_order_id)
