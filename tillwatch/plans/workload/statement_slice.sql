SELECT sql_handle, start_offset, end_offset, coalesce(object_name, 'Ad-Hoc') AS object_name,
       length(rtrim(batch_text, ' '))::INTEGER AS text_length,
       substring(batch_text, greatest(start_offset // 2, 1), greatest(0,
           (if(end_offset = -1, 2 * length(rtrim(batch_text, ' ')), end_offset) - start_offset) // 2
           + least(start_offset // 2, 1) - 1)) AS command
FROM (SELECT DISTINCT sql_handle, start_offset, end_offset FROM exec_log)
LEFT JOIN statement_text USING (sql_handle)
LEFT JOIN catalog_objects USING (object_id)
