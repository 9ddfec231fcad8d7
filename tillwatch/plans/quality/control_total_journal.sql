SELECT TIMESTAMP '2024-01-01' AS taken_at,
       'sale_ledger' AS table_name, min(sale_date) AS first_day, max(sale_date) AS last_day,
       (last_day - first_day + 1)::INTEGER AS day_count, count(*) AS sale_count,
       sum(total)::DECIMAL(22,2) AS total, sum(freight)::DECIMAL(22,2) AS freight
FROM sale_ledger
