SELECT detail_id, unit_price,
       (((line_total * 10000::DECIMAL(19,0))::HUGEINT // nullif(order_qty, 0))::DECIMAL(30,0)
           * 0.0001)::DECIMAL(19,4) AS net_unit_price
FROM order_detail
