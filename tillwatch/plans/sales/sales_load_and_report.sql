WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, sale_id) AS place FROM sale_ledger
)
SELECT sale_date, count(*) AS sale_count,
       sum(total)::DECIMAL(22,2) AS total, sum(freight)::DECIMAL(22,2) AS freight,
       count(*) FILTER (place <= 10000) AS top_count
FROM placed
GROUP BY sale_date
