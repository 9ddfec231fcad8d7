WITH regressed AS (
    SELECT sql_handle, start_offset, end_offset,
           quantile_disc(elapsed_us, 0.5) FILTER (compat_level = 140) AS median_us_140,
           quantile_disc(elapsed_us, 0.5) FILTER (compat_level = 150) AS median_us_150,
           count(DISTINCT grant_kb) FILTER (compat_level = 150) AS grants
    FROM (SELECT DISTINCT * FROM exec_log)
    GROUP BY ALL
    HAVING count(*) FILTER (compat_level = 140) >= 5 AND count(*) FILTER (compat_level = 150) >= 5
        AND 2 * median_us_150::HUGEINT > 3 * median_us_140::HUGEINT
), cut AS (
    SELECT *, regexp_replace(lower(batch_text), '[\x{10000}-\x{10FFFF}]', '~~', 'g') AS units,
           list_transform(
               [units, units[start_offset // 2 + 1:if(end_offset = -1, -1, end_offset // 2 + 1)]],
               lambda text: regexp_extract_all(
                   translate(
                       regexp_replace(text, '(?s)''[^'']*''|--[^\r\n]*|/\*.*?(\*/|$)', ' ', 'g'),
                       '[]', ''),
                   '[\p{L}\p{N}_@#$.]+|\S')) AS words
    FROM regressed LEFT JOIN statement_text USING (sql_handle)
), hinted AS (
    SELECT *, ' ' || array_to_string(words[2], ' ') || ' ' AS code,
           list_distinct([
               if(grants > 1, 'DISABLE_ROW_MODE_MEMORY_GRANT_FEEDBACK', NULL),
               if(list_has_any(words[2], regexp_extract_all(
                       array_to_string(words[1], ' '), '(@\S+) (as )?table\b', 1)),
                   'DISABLE_DEFERRED_COMPILATION_TV', NULL),
               if(regexp_matches(code, ' (group|order) by '), 'DISALLOW_BATCH_MODE', NULL),
               if(list_has_any(regexp_extract_all(code, '([^ .]+\.[^ .]+) \(', 1), (
                       SELECT list(lower(schema_name || '.' || object_name))
                       FROM catalog_objects WHERE object_type = 'scalar_function')),
                   'DISABLE_TSQL_SCALAR_UDF_INLINING', NULL)]) AS hints
    FROM cut
)
SELECT sql_handle, start_offset, end_offset, unnest(if(len(hints) = 0, ['NONE'], hints)) AS hint_name,
       median_us_140, median_us_150
FROM hinted
