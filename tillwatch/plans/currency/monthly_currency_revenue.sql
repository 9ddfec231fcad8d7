WITH rated AS (
    SELECT h.*, r.average_rate,
           CASE WHEN h.currency_rate_id IS NULL THEN 'BASE'
                ELSE coalesce(r.currency_code, 'UNKNOWN') END AS currency_code,
           ((sub_total * 100000000::DECIMAL(19,0))::HUGEINT
               // (average_rate * 10000::DECIMAL(19,0))::HUGEINT)::DECIMAL(30,0) * 0.0001
               AS quotient,
           CASE WHEN average_rate IS NULL THEN sub_total ELSE quotient END AS base_amount
    FROM order_header h LEFT JOIN currency_rate r USING (currency_rate_id)
), monthly AS (
    SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS month_id,
           monthname(order_date) AS month_name, currency_code, count(*) AS order_count,
           coalesce(sum(base_amount), 0)::DECIMAL(29,4) AS base_total
    FROM rated GROUP BY ALL
)
SELECT *, (sum(base_total) OVER (
    PARTITION BY order_year, currency_code ORDER BY month_id))::DECIMAL(29,4) AS year_to_date
FROM monthly
