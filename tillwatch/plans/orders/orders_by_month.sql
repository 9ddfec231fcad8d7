SELECT month_id::INTEGER AS month_id, monthname(make_date(2000, month_id, 1)) AS month_name,
       count(sales_order_id) AS order_count
FROM range(1, 13) months(month_id) LEFT JOIN order_header ON month(order_date) = month_id
GROUP BY ALL
ORDER BY month_id
