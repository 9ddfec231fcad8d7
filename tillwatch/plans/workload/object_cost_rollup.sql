WITH entries AS (
    SELECT * FROM statement_counters
    QUALIFY row_number() OVER (PARTITION BY sql_handle, start_offset, end_offset, creation_time
        ORDER BY polled_at DESC, counter_id DESC) = 1
)
SELECT o.object_id, schema_name, coalesce(object_name, 'Ad-Hoc') AS object_name,
       count(*) AS entry_count, sum(execution_count)::BIGINT AS execution_count,
       sum(total_elapsed_us)::BIGINT AS total_elapsed_us, sum(total_reads)::BIGINT AS total_reads,
       max(max_grant_kb) AS max_grant_kb,
       sum(total_elapsed_us) / (SELECT nullif(sum(total_elapsed_us), 0) FROM entries)
           AS elapsed_share
FROM entries
LEFT JOIN statement_text t USING (sql_handle)
LEFT JOIN catalog_objects o ON o.object_id = t.object_id
GROUP BY ALL
