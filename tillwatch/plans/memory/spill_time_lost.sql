WITH kinds AS (
    SELECT sql_handle, start_offset, end_offset, ideal_kb > grant_kb AS spilled, count(*) AS runs,
           sum(elapsed_us)::BIGINT AS elapsed_us, sum(cpu_us)::BIGINT AS cpu_us
    FROM (SELECT DISTINCT * FROM exec_log)
    GROUP BY ALL
)
SELECT sql_handle, start_offset, end_offset, s.runs AS spills, coalesce(f.runs, 0) AS fits,
       s.elapsed_us AS spill_us,
       s.elapsed_us - s.cpu_us * (f.elapsed_us / nullif(f.cpu_us, 0)) AS lost_us
FROM (SELECT * FROM kinds WHERE spilled) s
LEFT JOIN (SELECT * FROM kinds WHERE NOT spilled) f USING (sql_handle, start_offset, end_offset)
