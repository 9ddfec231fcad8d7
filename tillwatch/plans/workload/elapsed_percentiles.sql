WITH sorted AS (
    SELECT sql_handle, start_offset, end_offset, count(*) AS runs,
           list(elapsed_us ORDER BY elapsed_us) AS times
    FROM (SELECT DISTINCT * FROM exec_log) GROUP BY ALL
)
SELECT sql_handle, start_offset, end_offset, runs, times[(runs * 50 + 99) // 100] AS p50_us,
       times[(runs * 95 + 99) // 100] AS p95_us, times[(runs * 99 + 99) // 100] AS p99_us
FROM sorted
