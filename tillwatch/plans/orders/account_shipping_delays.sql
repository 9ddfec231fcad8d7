SELECT account_number, count(delay) AS shipped_orders,
       min(delay) AS min_days, avg(delay) AS avg_days, max(delay) AS max_days
FROM (SELECT *, (ship_date::DATE - order_date::DATE)::INTEGER AS delay FROM order_header)
GROUP BY account_number
