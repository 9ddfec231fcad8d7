WITH errors AS (
    SELECT *, greatest(est_rows, 1)::HUGEINT AS estimated,
           greatest(actual_rows, 1)::HUGEINT AS actual,
           greatest(estimated, actual) / least(estimated, actual) AS ratio
    FROM (SELECT DISTINCT * FROM exec_log)
    WHERE compat_level IS NOT NULL AND est_rows IS NOT NULL AND actual_rows IS NOT NULL
)
SELECT sql_handle, start_offset, end_offset, compat_level, count(*) AS runs,
       count(*) FILTER (estimated = 1 AND actual > 1) AS one_row_guesses,
       count(*) FILTER (actual >= 10 * estimated) AS far_under,
       count(*) FILTER (estimated >= 10 * actual) AS far_over,
       max(ratio) AS max_error, geomean(ratio) AS typical_error
FROM errors
GROUP BY ALL
