SELECT *, (row_number() OVER (ORDER BY total DESC NULLS LAST, sale_id))::INTEGER AS place
FROM sale_ledger
ORDER BY place
LIMIT 10000
