SELECT sales_order_id AS order_id, order_date::DATE AS placed_on, ship_date::DATE AS shipped_on,
       sub_total AS amount
FROM order_header
