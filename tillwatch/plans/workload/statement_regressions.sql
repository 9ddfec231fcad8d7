WITH days AS (
    SELECT sql_handle, start_offset, end_offset, ts::DATE AS run_date,
           count(*) AS runs, sum(elapsed_us) AS total_us
    FROM (SELECT DISTINCT * FROM exec_log) GROUP BY ALL
)
SELECT sql_handle, start_offset, end_offset, today.run_date, today.runs,
       (today.total_us // today.runs)::BIGINT AS avg_us,
       sum(earlier.runs)::BIGINT AS baseline_runs,
       (sum(earlier.total_us) // sum(earlier.runs))::BIGINT AS baseline_avg_us
FROM days today JOIN days earlier USING (sql_handle, start_offset, end_offset)
WHERE today.run_date - earlier.run_date BETWEEN 1 AND 7 AND today.runs >= 3
GROUP BY sql_handle, start_offset, end_offset, today.run_date, today.runs, today.total_us
HAVING baseline_runs >= 10 AND avg_us > 2 * baseline_avg_us
