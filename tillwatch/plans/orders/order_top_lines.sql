WITH largest AS (
    SELECT *, row_number() OVER (
        PARTITION BY sales_order_id ORDER BY line_total DESC NULLS LAST, detail_id) AS place
    FROM order_detail
    QUALIFY place <= 3
)
SELECT sales_order_id, order_date, coalesce(place, 0)::INTEGER AS place,
       detail_id, product_id, line_total
FROM order_header LEFT JOIN largest USING (sales_order_id)
