SELECT sale_id::VARCHAR AS sale_id, sale_date::VARCHAR AS sale_date,
       total::VARCHAR AS total, freight::VARCHAR AS freight
FROM sale_ledger
