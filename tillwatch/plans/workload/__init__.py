"""SQL statement costs, computed from the execution log and the polled counters."""
