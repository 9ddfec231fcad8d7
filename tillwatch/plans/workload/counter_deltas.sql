WITH polls AS (
    SELECT * FROM statement_counters
    QUALIFY counter_id = max(counter_id) OVER (
        PARTITION BY sql_handle, start_offset, end_offset, creation_time, polled_at)
)
SELECT counter_id, sql_handle, start_offset, end_offset,
       lag(polled_at, 1, creation_time) OVER entry AS interval_start, polled_at,
       execution_count - lag(execution_count, 1, 0) OVER entry AS executions,
       total_grant_kb - lag(total_grant_kb, 1, 0) OVER entry AS grant_kb,
       total_elapsed_us - lag(total_elapsed_us, 1, 0) OVER entry AS elapsed_us,
       total_reads - lag(total_reads, 1, 0) OVER entry AS logical_reads
FROM polls
WINDOW entry AS (
    PARTITION BY sql_handle, start_offset, end_offset, creation_time ORDER BY polled_at)
