SELECT counter_id, coalesce(object_name, 'Ad-Hoc') AS object_name,
       substring(batch_text, greatest(start_offset // 2, 1), greatest(0,
           (if(end_offset = -1, 2 * length(rtrim(batch_text, ' ')), end_offset) - start_offset) // 2
           + least(start_offset // 2, 1) - 1)) AS command,
       creation_time, execution_count,
       total_grant_kb // nullif(execution_count, 0) AS avg_grant_kb,
       last_grant_kb, min_grant_kb, max_grant_kb,
       total_used_kb // nullif(execution_count, 0) AS avg_used_kb,
       last_used_kb, min_used_kb, max_used_kb, last_ideal_kb,
       total_elapsed_us // nullif(execution_count, 0) // 1000 AS avg_elapsed_ms,
       last_elapsed_us // 1000 AS last_elapsed_ms,
       min_elapsed_us // 1000 AS min_elapsed_ms, max_elapsed_us // 1000 AS max_elapsed_ms,
       total_reads // nullif(execution_count, 0) AS avg_reads, last_reads, min_reads, max_reads
FROM statement_counters
JOIN statement_text USING (sql_handle)
LEFT JOIN catalog_objects USING (object_id)
WHERE batch_text ILIKE '%where UnitPrice between%'
  AND batch_text NOT ILIKE '%sys.dm_exec_query_stats%'
