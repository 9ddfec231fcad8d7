WITH copies AS (
    SELECT *, unnest(range(1, 31))::INTEGER AS copy_no
    FROM order_header LEFT JOIN currency_rate USING (currency_rate_id)
)
SELECT row_number() OVER (ORDER BY copy_no, sales_order_id) AS big_order_id, copy_no,
       sales_order_id AS source_order_id, currency_rate_id, average_rate,
       (1 + ('0x' || md5(copy_no || ':m')[:8])::BIGINT % 1000000 * 0.000001)::DECIMAL(7,6)
           AS factor,
       (sub_total * factor)::DECIMAL(19,4) AS sub_total
FROM copies
