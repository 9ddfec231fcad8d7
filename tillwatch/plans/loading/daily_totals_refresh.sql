WITH winners AS (
    SELECT * FROM sale_batches
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, entry_id DESC) = 1
), current_sales AS (
    SELECT sale_id, sale_date, total, freight FROM winners
    UNION ALL
    SELECT * FROM sale_ledger ANTI JOIN winners USING (sale_id)
)
SELECT sale_date, count(*) AS sale_count,
       sum(total)::DECIMAL(22,2) AS total, sum(freight)::DECIMAL(22,2) AS freight
FROM current_sales
GROUP BY sale_date
