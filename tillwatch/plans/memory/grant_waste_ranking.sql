WITH statements AS (
    SELECT sql_handle, start_offset, end_offset, count(*) AS runs,
           count(*) FILTER (2 * used_kb < grant_kb) AS oversized_runs,
           (sum(grant_kb - used_kb) FILTER (2 * used_kb < grant_kb))::BIGINT AS wasted_kb
    FROM (SELECT DISTINCT * FROM exec_log) GROUP BY ALL
)
SELECT (row_number() OVER (
           ORDER BY wasted_kb DESC, sql_handle, start_offset, end_offset))::INTEGER AS place,
       sql_handle, start_offset, end_offset, coalesce(object_name, 'Ad-Hoc') AS object_name,
       runs, oversized_runs, wasted_kb
FROM statements
LEFT JOIN statement_text USING (sql_handle)
LEFT JOIN catalog_objects USING (object_id)
WHERE oversized_runs > 0
QUALIFY place <= 100
