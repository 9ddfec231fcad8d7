SELECT sql_handle, start_offset, end_offset,
       min(ts) AS first_seen, count(*) AS execution_count,
       (sum(grant_kb) // count(grant_kb))::BIGINT AS avg_grant_kb,
       last(grant_kb ORDER BY ts, exec_id) AS last_grant_kb,
       min(grant_kb) AS min_grant_kb, max(grant_kb) AS max_grant_kb,
       (sum(used_kb) // count(used_kb))::BIGINT AS avg_used_kb,
       last(used_kb ORDER BY ts, exec_id) AS last_used_kb,
       min(used_kb) AS min_used_kb, max(used_kb) AS max_used_kb,
       last(ideal_kb ORDER BY ts, exec_id) AS last_ideal_kb,
       (sum(elapsed_us) // count(elapsed_us) // 1000)::BIGINT AS avg_elapsed_ms,
       last(elapsed_us ORDER BY ts, exec_id) // 1000 AS last_elapsed_ms,
       min(elapsed_us) // 1000 AS min_elapsed_ms, max(elapsed_us) // 1000 AS max_elapsed_ms,
       (sum(logical_reads) // count(logical_reads))::BIGINT AS avg_reads,
       last(logical_reads ORDER BY ts, exec_id) AS last_reads,
       min(logical_reads) AS min_reads, max(logical_reads) AS max_reads
FROM (SELECT DISTINCT * FROM exec_log)
GROUP BY ALL
