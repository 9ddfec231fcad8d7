WITH sites AS (
    SELECT sql_handle, object_id AS owner_id,
           lower(unnest(regexp_extract_all(batch_text, '([\p{L}\p{Nd}_.]+) *\(', 1))) AS name
    FROM statement_text
), costs AS (
    SELECT sql_handle, count(*) AS runs, sum(cpu_us) AS cpu_us
    FROM (SELECT DISTINCT * FROM exec_log) GROUP BY sql_handle
)
SELECT object_id, schema_name, object_name, coalesce(sum(uses), 0)::BIGINT AS call_sites,
       count(uses) AS caller_count, coalesce(sum(runs), 0)::BIGINT AS runs,
       coalesce(sum(cpu_us), 0)::BIGINT AS cpu_us
FROM catalog_objects
LEFT JOIN (SELECT *, count(*) AS uses FROM sites GROUP BY ALL)
    ON name = lower(schema_name || '.' || object_name) AND owner_id IS DISTINCT FROM object_id
LEFT JOIN costs USING (sql_handle)
WHERE object_type = 'scalar_function'
GROUP BY ALL
