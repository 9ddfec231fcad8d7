SELECT counter_id, polled_at, sql_handle, object_id, batch_text
FROM statement_counters LEFT JOIN statement_text USING (sql_handle)
