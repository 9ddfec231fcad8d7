WITH days AS (
    SELECT sale_date, date_trunc('month', sale_date) AS month_start,
           sum(total)::DECIMAL(22,2) AS total
    FROM sale_ledger GROUP BY ALL
), months AS (
    SELECT month_start, sum(total)::DECIMAL(22,2) AS month_total, count(total) AS selling_days
    FROM days GROUP BY month_start
)
SELECT sale_date, total, month_total, selling_days
FROM days JOIN months USING (month_start)
WHERE total * selling_days > 2 * month_total
