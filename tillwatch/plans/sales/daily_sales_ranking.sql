SELECT sale_date, sum(total)::DECIMAL(22,2) AS total, sum(freight)::DECIMAL(22,2) AS freight,
       rank() OVER (ORDER BY sum(total) DESC NULLS LAST) AS sales_rank
FROM sale_ledger
GROUP BY sale_date
ORDER BY sales_rank
