SELECT counter_id, total_elapsed_us // nullif(execution_count, 0) // 1000 AS avg_elapsed_ms,
       (max_elapsed_us - min_elapsed_us) // 1000 AS spread_ms,
       total_used_kb * 100 // nullif(total_grant_kb, 0) AS used_percent
FROM statement_counters
