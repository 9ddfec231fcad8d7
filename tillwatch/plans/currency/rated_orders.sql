SELECT h.*, r.average_rate,
       CASE WHEN h.currency_rate_id IS NULL THEN 'BASE'
            ELSE coalesce(r.currency_code, 'UNKNOWN') END AS currency_code
FROM order_header h LEFT JOIN currency_rate r USING (currency_rate_id)
