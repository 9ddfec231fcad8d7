WITH runs AS (
    SELECT DISTINCT * FROM exec_log WHERE ideal_kb > 0
), candidates AS (
    SELECT DISTINCT sql_handle, start_offset, end_offset, ideal_kb AS candidate_kb FROM runs
)
SELECT sql_handle, start_offset, end_offset, count(*) AS runs, candidate_kb AS best_grant_kb,
       count(*) FILTER (candidate_kb BETWEEN ideal_kb AND 2 * ideal_kb) AS best_fits,
       count(*) FILTER (grant_kb BETWEEN ideal_kb AND 2 * ideal_kb) AS logged_fits
FROM candidates JOIN runs USING (sql_handle, start_offset, end_offset)
GROUP BY sql_handle, start_offset, end_offset, candidate_kb
QUALIFY row_number() OVER (
    PARTITION BY sql_handle, start_offset, end_offset ORDER BY best_fits DESC, candidate_kb) = 1
