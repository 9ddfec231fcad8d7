SELECT month_id::INTEGER AS month_id, monthname(make_date(2000, month_id, 1)) AS month_name,
       count(sale_id) AS sale_count,
       sum(total)::DECIMAL(22,2) AS total, sum(freight)::DECIMAL(22,2) AS freight
FROM range(1, 13) months(month_id) LEFT JOIN sale_ledger ON month(sale_date) = month_id
GROUP BY ALL
ORDER BY month_id
