SELECT * FROM sale_ledger
