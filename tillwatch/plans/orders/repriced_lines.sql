SELECT detail_id, (unit_price * 1.035)::DECIMAL(19,4) AS unit_price,
       (line_total * 1.035)::DECIMAL(19,4) AS line_total
FROM order_detail
