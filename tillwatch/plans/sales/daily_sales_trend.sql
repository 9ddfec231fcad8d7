WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day
    FROM sale_ledger
), days AS (
    SELECT day, count(sale_id) AS sale_count, coalesce(sum(total), 0)::DECIMAL(22,2) AS total
    FROM calendar LEFT JOIN sale_ledger ON sale_date = day
    GROUP BY day
)
SELECT day AS sale_date, sale_count, total,
       (sum(total) OVER (ORDER BY day ROWS 6 PRECEDING))::DECIMAL(22,2) AS week_total,
       (sum(total) OVER (ORDER BY day))::DECIMAL(22,2) AS running_total,
       (total - lag(total, 7) OVER (ORDER BY day))::DECIMAL(22,2) AS week_change
FROM days
