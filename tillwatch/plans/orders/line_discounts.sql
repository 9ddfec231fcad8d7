SELECT detail_id, (order_qty * unit_price)::DECIMAL(29,4) AS list_value,
       (list_value * coalesce(unit_discount, 0)::DECIMAL(5,4))::DECIMAL(29,4) AS discount,
       line_total AS billed
FROM order_detail
