SELECT *, rank() OVER (ORDER BY line_total NULLS FIRST) AS sort_rank
FROM order_detail
WHERE unit_price BETWEEN 100 AND 12600
ORDER BY sort_rank
