SELECT detail_id, sales_order_id, line_total,
       (order_qty * unit_price * coalesce(1 - unit_discount, 1)::DECIMAL(6,4))::DECIMAL(29,4)
           AS expected_total,
       (line_total - expected_total)::DECIMAL(29,4) AS difference
FROM order_detail
WHERE order_qty IS NOT NULL AND unit_price IS NOT NULL
  AND line_total IS DISTINCT FROM expected_total
