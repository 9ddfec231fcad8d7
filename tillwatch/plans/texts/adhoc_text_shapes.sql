WITH shapes AS (
    SELECT sql_handle, regexp_replace(batch_text, '''[^'']*''', '?', 'g') AS unquoted,
           translate(unquoted, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered,
           regexp_replace(lowered, '(^|[^a-z0-9_])[0-9]+', '\1?', 'g') AS unnumbered,
           trim(regexp_replace(unnumbered, '[ \t\r\n]+', ' ', 'g'), ' ') AS spaced,
           regexp_replace(spaced, '\?([., ]*\?)+', '?', 'g') AS shape
    FROM statement_text
    WHERE object_id IS NULL AND batch_text IS NOT NULL
), costs AS (
    SELECT sql_handle, count(*) AS runs, sum(elapsed_us) AS elapsed_us
    FROM (SELECT DISTINCT * FROM exec_log) GROUP BY sql_handle
)
SELECT shape, count(*) AS batch_count, min(sql_handle) AS first_handle,
       coalesce(sum(runs), 0)::BIGINT AS runs, coalesce(sum(elapsed_us), 0)::BIGINT AS elapsed_us
FROM shapes LEFT JOIN costs USING (sql_handle)
GROUP BY shape
