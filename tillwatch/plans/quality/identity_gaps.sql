SELECT sale_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - sale_id - 1 AS missing_count
FROM (SELECT sale_id, lead(sale_id) OVER (ORDER BY sale_id) AS next_id FROM sale_ledger)
WHERE next_id - 1 > sale_id
