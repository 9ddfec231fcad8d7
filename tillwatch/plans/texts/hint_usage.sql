WITH clauses AS (
    SELECT sql_handle, unnest(regexp_extract_all(
        batch_text, '(?i)use[ \t\r\n]+hint[ \t\r\n]*\(([^)]*)\)', 1)) AS clause
    FROM statement_text
), hints AS (
    SELECT sql_handle,
           upper(unnest(regexp_extract_all(clause, '''([A-Za-z0-9_]+)''', 1))) AS hint_name
    FROM clauses
), costs AS (
    SELECT sql_handle, count(*) AS runs, sum(elapsed_us) AS elapsed_us
    FROM (SELECT DISTINCT * FROM exec_log) GROUP BY sql_handle
)
SELECT hint_name, sum(uses)::BIGINT AS mentions, count(*) AS batch_count,
       coalesce(sum(runs), 0)::BIGINT AS runs, coalesce(sum(elapsed_us), 0)::BIGINT AS elapsed_us
FROM (SELECT sql_handle, hint_name, count(*) AS uses FROM hints GROUP BY ALL)
LEFT JOIN costs USING (sql_handle)
GROUP BY hint_name
