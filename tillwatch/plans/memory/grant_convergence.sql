WITH numbered AS (
    SELECT *, row_number() OVER history AS run_no,
           grant_kb != lag(grant_kb) OVER history AS changed
    FROM (SELECT DISTINCT * FROM exec_log)
    WHERE compat_level = 150 AND grant_kb IS NOT NULL
    WINDOW history AS (PARTITION BY sql_handle, start_offset, end_offset ORDER BY ts, exec_id)
), settled AS (
    SELECT *, max(if(changed, run_no, 1)) OVER (
        PARTITION BY sql_handle, start_offset, end_offset) AS settled_run
    FROM numbered
)
SELECT sql_handle, start_offset, end_offset, count(*) AS runs,
       arg_min(grant_kb, run_no) AS first_grant_kb, arg_max(grant_kb, run_no) AS final_grant_kb,
       count(*) FILTER (changed) AS change_count, settled_run,
       count(*) FILTER (ideal_kb > grant_kb AND run_no < settled_run) AS spills_before,
       count(*) FILTER (ideal_kb > grant_kb AND run_no >= settled_run) AS spills_after
FROM settled
GROUP BY ALL
