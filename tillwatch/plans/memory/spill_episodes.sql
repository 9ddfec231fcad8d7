WITH series AS (
    SELECT *, ideal_kb > grant_kb AS spilled,
           row_number() OVER (
               PARTITION BY sql_handle, start_offset, end_offset ORDER BY ts, exec_id)
           - row_number() OVER (
               PARTITION BY sql_handle, start_offset, end_offset, spilled ORDER BY ts, exec_id)
               AS series_no
    FROM (SELECT DISTINCT * FROM exec_log)
    WHERE ideal_kb IS NOT NULL AND grant_kb IS NOT NULL
)
SELECT first(exec_id ORDER BY ts, exec_id) AS first_exec_id, sql_handle, start_offset, end_offset,
       min(ts) AS started_at, max(ts) AS ended_at, count(*) AS runs,
       sum(ideal_kb - grant_kb)::BIGINT AS shortfall_kb,
       count(DISTINCT grant_kb) > 1 AS grant_changed
FROM series
WHERE spilled
GROUP BY sql_handle, start_offset, end_offset, series_no
HAVING count(*) >= 2
