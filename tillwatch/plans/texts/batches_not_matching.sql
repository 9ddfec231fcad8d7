SELECT * FROM statement_text WHERE batch_text NOT ILIKE '%sys.dm_exec_query_stats%'
