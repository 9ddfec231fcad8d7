SELECT o.*,
       (SELECT count(*) FROM statement_text t WHERE t.object_id = o.object_id) AS text_count,
       (SELECT max(polled_at) FROM statement_text t JOIN statement_counters USING (sql_handle)
        WHERE t.object_id = o.object_id) AS last_polled_at
FROM catalog_objects o
WHERE NOT EXISTS (
    SELECT * FROM statement_text t JOIN exec_log USING (sql_handle) WHERE t.object_id = o.object_id)
