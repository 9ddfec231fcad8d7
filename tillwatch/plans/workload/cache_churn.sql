WITH entries AS (
    SELECT * FROM statement_counters
    QUALIFY row_number() OVER (PARTITION BY sql_handle, start_offset, end_offset, creation_time
        ORDER BY polled_at DESC, counter_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY sql_handle, start_offset, end_offset ORDER BY creation_time) AS entry_no
    FROM entries
)
SELECT creation_time::DATE AS cached_on, count(*) AS entry_count,
       count(*) FILTER (entry_no > 1) AS recached,
       count(*) FILTER (execution_count = 1) AS single_use,
       sum(execution_count)::BIGINT AS execution_count
FROM numbered
GROUP BY ALL
