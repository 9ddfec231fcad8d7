WITH copies AS (SELECT *, unnest(range(1, 31))::INTEGER AS copy_no FROM order_header)
SELECT sales_order_id, currency_rate_id, (sub_total * factor)::DECIMAL(19,4) AS sub_total,
       copy_no, factor
FROM (
    SELECT *,
           (1 + ('0x' || md5(copy_no || ':m')[:8])::BIGINT % 1000000 * 0.000001)::DECIMAL(7,6)
               AS factor
    FROM copies
)
