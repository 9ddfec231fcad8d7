-- Each four-byte character is followed by a filler for its second unit, which is removed again.
SELECT sql_handle, start_offset, end_offset,
       replace(
           substring(units, first_unit + 1,
               greatest(if(end_offset = -1, length(units), end_offset // 2) - first_unit, 0)),
           chr(1114111), '') AS statement
FROM (
    SELECT *, greatest(start_offset // 2, 0) AS first_unit,
           regexp_replace(batch_text, '[\x{10000}-\x{10FFFF}]', '\0' || chr(1114111), 'g') AS units
    FROM (SELECT DISTINCT sql_handle, start_offset, end_offset FROM exec_log)
    LEFT JOIN statement_text USING (sql_handle)
)
