SELECT (ship_date::DATE - order_date::DATE + 1)::INTEGER AS day_count, count(*) AS order_count
FROM order_header
GROUP BY day_count
