WITH levels AS (
    SELECT sql_handle, start_offset, end_offset, compat_level, count(*) AS runs,
           (sum(elapsed_us) // count(*))::BIGINT AS elapsed,
           (sum(cpu_us) // count(*))::BIGINT AS cpu,
           (sum(logical_reads) // count(*))::BIGINT AS pages
    FROM (SELECT DISTINCT * FROM exec_log) GROUP BY ALL
)
SELECT sql_handle, start_offset, end_offset, a.runs AS runs_140, b.runs AS runs_150,
       a.elapsed AS elapsed_us_140, b.elapsed AS elapsed_us_150,
       a.cpu AS cpu_us_140, b.cpu AS cpu_us_150, a.pages AS reads_140, b.pages AS reads_150,
       a.elapsed / nullif(b.elapsed, 0) AS elapsed_gain, a.cpu / nullif(b.cpu, 0) AS cpu_gain,
       a.pages / nullif(b.pages, 0) AS reads_gain
FROM levels a JOIN levels b USING (sql_handle, start_offset, end_offset)
WHERE a.compat_level = 140 AND b.compat_level = 150
