"""Batch jobs, organized by subject area.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables
also take `out_dir`. Where a job can be expressed in plain SQL, an adjacent `<job>.sql` holds the
equivalent DuckDB query, and the tests compare the two results.
"""
