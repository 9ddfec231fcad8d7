"""Streaming jobs that incrementally update stored tables as input files arrive.

Each job processes the data that has arrived since its last run with the same `out_dir`, and returns
the stored result. There are no watermarks: late rows are never dropped, and deduplication has no
time limit. All jobs accept the options of `runs.StreamRun`.
"""
