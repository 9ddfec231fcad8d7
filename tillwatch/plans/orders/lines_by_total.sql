SELECT * FROM order_detail ORDER BY line_total NULLS FIRST, detail_id
