SELECT sales_order_id, coalesce(purchase_order_number, 'Retail') AS purchase_order,
       coalesce(account_number, 'Unknown') AS account
FROM order_header
