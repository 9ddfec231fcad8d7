SELECT sale_date,
       (row_number() OVER (PARTITION BY sale_date ORDER BY total DESC, sale_id))::INTEGER AS place,
       sale_id, total, (sum(total) OVER (PARTITION BY sale_date))::DECIMAL(22,2) AS day_total
FROM sale_ledger
WHERE sale_date IS NOT NULL AND total IS NOT NULL
QUALIFY place <= 10
