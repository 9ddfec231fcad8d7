WITH copies AS (
    SELECT *, unnest(range(1, 31)) AS copy_no
    FROM order_header LEFT JOIN currency_rate USING (currency_rate_id)
), converted AS (
    SELECT currency_rate_id, average_rate,
           (1 + ('0x' || md5(copy_no || ':m')[:8])::BIGINT % 1000000 * 0.000001)::DECIMAL(7,6)
               AS factor,
           (sub_total * factor)::DECIMAL(19,4) AS amount,
           ((amount * 100000000::DECIMAL(19,0))::HUGEINT
               // (average_rate * 10000::DECIMAL(19,0))::HUGEINT)::DECIMAL(30,0) * 0.0001
               AS quotient
    FROM copies
)
SELECT count(*) AS row_count,
       sum(if(currency_rate_id IS NULL, amount, quotient))::DECIMAL(29,4) AS inline_total,
       sum(if(average_rate IS NULL, amount, quotient))::DECIMAL(29,4) AS function_total
FROM converted
