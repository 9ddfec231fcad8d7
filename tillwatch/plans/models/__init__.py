"""Statistical models of sales and workload data."""
