SELECT sales_order_id, h.currency_rate_id,
       CASE WHEN average_rate IS NOT NULL THEN 'rated'
            WHEN r.currency_rate_id IS NOT NULL THEN 'blank'
            WHEN h.currency_rate_id IS NOT NULL THEN 'unknown'
            ELSE 'base' END AS rate_status
FROM order_header h LEFT JOIN currency_rate r ON r.currency_rate_id = h.currency_rate_id
