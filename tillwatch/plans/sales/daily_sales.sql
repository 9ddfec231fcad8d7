SELECT sale_date, count(*) AS sale_count,
       sum(total)::DECIMAL(22,2) AS total, sum(freight)::DECIMAL(22,2) AS freight
FROM sale_ledger
GROUP BY sale_date
