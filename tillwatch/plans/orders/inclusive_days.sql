SELECT sales_order_id, order_date, ship_date,
       (ship_date::DATE - order_date::DATE + 1)::INTEGER AS day_count
FROM order_header
