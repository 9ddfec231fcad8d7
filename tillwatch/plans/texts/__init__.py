"""Analysis of logged SQL batch text, weighted by execution workload."""
