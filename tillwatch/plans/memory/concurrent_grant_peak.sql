WITH holds AS (
    SELECT ts AS began, ts + to_microseconds(elapsed_us) AS ended, grant_kb
    FROM (SELECT DISTINCT * FROM exec_log)
    WHERE grant_kb > 0 AND elapsed_us > 0
), changes(instant, kb, holders) AS (
    SELECT began, grant_kb, 1 FROM holds
    UNION ALL
    SELECT ended, -grant_kb, -1 FROM holds
    UNION ALL
    SELECT unnest(generate_series(date_trunc('hour', min(began)), max(ended), INTERVAL 1 HOUR)),
           0, 0
    FROM holds
), levels AS (
    SELECT instant, sum(sum(kb)) OVER (ORDER BY instant) AS held,
           sum(sum(holders)) OVER (ORDER BY instant) AS running
    FROM changes GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, held::BIGINT AS peak_kb, instant AS peak_at,
       running::BIGINT AS running
FROM levels
WHERE held > 0
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY held DESC, instant) = 1
