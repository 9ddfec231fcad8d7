SELECT * FROM statement_text WHERE batch_text ILIKE '%where UnitPrice between%'
