WITH windowed AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM exec_log)
)
SELECT window_start, count(*) AS runs, count(*) FILTER (ideal_kb > grant_kb) AS spills,
       coalesce(sum(ideal_kb - grant_kb) FILTER (ideal_kb > grant_kb), 0)::BIGINT AS shortfall_kb,
       count(*) FILTER (2 * used_kb < grant_kb) AS oversized
FROM windowed
GROUP BY window_start
