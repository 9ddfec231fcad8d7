SELECT sql_handle, length(rtrim(batch_text, ' '))::INTEGER AS text_length,
       (length(batch_text) - text_length)::INTEGER AS padding
FROM statement_text
