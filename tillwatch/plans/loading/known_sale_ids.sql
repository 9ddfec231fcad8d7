SELECT sale_id FROM sale_ledger
UNION
SELECT sale_id FROM sale_batches WHERE sale_id IS NOT NULL
