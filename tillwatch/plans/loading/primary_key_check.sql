WITH uses AS (
    SELECT sale_id, NULL::BIGINT AS batch_id FROM sale_ledger
    UNION ALL
    SELECT sale_id, batch_id FROM (SELECT DISTINCT * FROM sale_batches)
)
SELECT sale_id, count(*) - count(batch_id) AS ledger_rows, count(batch_id) AS batch_rows,
       min(batch_id) AS first_batch_id
FROM uses
GROUP BY sale_id
HAVING sale_id IS NULL OR count(*) > 1
