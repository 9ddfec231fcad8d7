WITH RECURSIVE runs AS (
    SELECT DISTINCT * FROM exec_log
), members AS (
    SELECT exec_id AS root_exec_id, exec_id, 0 AS depth
    FROM runs ANTI JOIN runs parent ON parent.exec_id = runs.parent_exec_id
    UNION ALL
    SELECT root_exec_id, runs.exec_id, depth + 1
    FROM members JOIN runs ON runs.parent_exec_id = members.exec_id
)
SELECT root_exec_id, arg_min(sql_handle, depth) AS sql_handle, count(*) - 1 AS nested_count,
       max(depth) AS max_depth, arg_min(cpu_us, depth) AS own_cpu_us,
       sum(cpu_us)::BIGINT AS tree_cpu_us, sum(logical_reads)::BIGINT AS tree_reads
FROM members JOIN runs USING (exec_id)
GROUP BY root_exec_id
HAVING count(*) > 1
