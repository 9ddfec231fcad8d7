"""Spark jobs for analyzing sales orders and the SQL workload that serves them."""

__version__ = "0.1.0"
