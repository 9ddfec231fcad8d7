WITH winners AS (
    SELECT * FROM sale_batches
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, entry_id DESC) = 1
)
SELECT sale_id, w.sale_date, w.total, w.freight,
       if(l.sale_id IS NULL, 'inserted', 'updated') AS outcome, entry_id
FROM winners w LEFT JOIN sale_ledger l USING (sale_id)
UNION ALL
SELECT *, 'kept', NULL FROM sale_ledger ANTI JOIN winners USING (sale_id)
