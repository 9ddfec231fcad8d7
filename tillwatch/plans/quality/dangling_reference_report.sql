WITH links(link_name, link_key, found) AS (
    SELECT 'line_order', sales_order_id, p.sales_order_id IS NOT NULL
    FROM order_detail LEFT JOIN order_header p USING (sales_order_id)
    UNION ALL
    SELECT 'order_rate', currency_rate_id, p.currency_rate_id IS NOT NULL
    FROM order_header LEFT JOIN currency_rate p USING (currency_rate_id)
    UNION ALL
    SELECT 'exec_text', sql_handle, p.sql_handle IS NOT NULL
    FROM (SELECT DISTINCT * FROM exec_log) LEFT JOIN statement_text p USING (sql_handle)
    UNION ALL
    SELECT 'text_object', object_id, p.object_id IS NOT NULL
    FROM statement_text LEFT JOIN catalog_objects p USING (object_id)
)
SELECT link_name, count(found) AS row_count, count(found) - count(link_key) AS null_rows,
       count(link_key) FILTER (NOT found) AS dangling_rows,
       count(DISTINCT link_key) FILTER (NOT found) AS dangling_keys
FROM (VALUES ('line_order'), ('order_rate'), ('exec_text'), ('text_object')) names(link_name)
LEFT JOIN links USING (link_name)
GROUP BY link_name
