WITH polls AS (
    SELECT * FROM statement_counters
    QUALIFY row_number() OVER (PARTITION BY sql_handle, start_offset, end_offset
        ORDER BY polled_at DESC, counter_id DESC) = 1
), logged AS (
    SELECT sql_handle, start_offset, end_offset, count(*) AS runs, sum(elapsed_us) AS elapsed,
           sum(logical_reads) AS pages, min(elapsed_us) AS fastest, max(elapsed_us) AS slowest,
           max(grant_kb) AS largest, last(elapsed_us ORDER BY ts, exec_id) AS latest
    FROM (SELECT DISTINCT * FROM exec_log)
    LEFT JOIN polls USING (sql_handle, start_offset, end_offset)
    WHERE polled_at IS NULL OR ts > polled_at
    GROUP BY ALL
)
SELECT sql_handle, start_offset, end_offset, coalesce(runs, 0) AS new_runs,
       coalesce(execution_count, 0) + coalesce(runs, 0) AS execution_count,
       (coalesce(total_elapsed_us, 0) + coalesce(elapsed, 0))::BIGINT AS total_elapsed_us,
       (coalesce(total_reads, 0) + coalesce(pages, 0))::BIGINT AS total_reads,
       least(min_elapsed_us, fastest) AS min_elapsed_us,
       greatest(max_elapsed_us, slowest) AS max_elapsed_us,
       greatest(max_grant_kb, largest) AS max_grant_kb,
       coalesce(latest, last_elapsed_us) AS last_elapsed_us
FROM polls FULL JOIN logged USING (sql_handle, start_offset, end_offset)
