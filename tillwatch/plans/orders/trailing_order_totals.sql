WITH periods AS (
    SELECT days_back::DECIMAL(6,2) AS days_back,
           TIMESTAMP '2024-01-01' - to_seconds((days_back * 86400)::BIGINT) AS window_start
    FROM (VALUES (0.5), (7), (30.25), (365.25), (1233)) lengths(days_back)
)
SELECT days_back, window_start, count(sales_order_id) AS order_count,
       sum(sub_total)::DECIMAL(29,4) AS sub_total
FROM periods
LEFT JOIN order_header ON order_date >= window_start AND order_date < TIMESTAMP '2024-01-01'
GROUP BY days_back, window_start
