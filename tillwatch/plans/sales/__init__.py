"""Reports on the sale ledger."""
