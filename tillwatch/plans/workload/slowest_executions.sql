SELECT exec_id, ts, sql_handle, start_offset, end_offset, elapsed_us,
       (row_number() OVER (ORDER BY elapsed_us DESC, exec_id))::INTEGER AS place
FROM (SELECT DISTINCT * FROM exec_log)
ORDER BY place
LIMIT 1000
