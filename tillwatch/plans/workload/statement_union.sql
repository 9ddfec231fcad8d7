SELECT sql_handle, start_offset, end_offset FROM exec_log
UNION
SELECT sql_handle, start_offset, end_offset FROM statement_counters
