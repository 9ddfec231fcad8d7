SELECT sale_date, total, freight FROM sale_ledger
