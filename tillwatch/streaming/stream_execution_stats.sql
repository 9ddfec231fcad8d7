SELECT sql_handle, start_offset, end_offset, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) AS execution_count, sum(elapsed_us)::BIGINT AS total_elapsed_us,
       sum(logical_reads)::BIGINT AS total_reads,
       min(grant_kb) AS min_grant_kb, max(grant_kb) AS max_grant_kb,
       last(grant_kb ORDER BY ts, exec_id) AS last_grant_kb,
       last(elapsed_us ORDER BY ts, exec_id) AS last_elapsed_us
FROM (SELECT DISTINCT * FROM exec_log)
GROUP BY ALL
