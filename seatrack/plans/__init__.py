"""Whole jobs and ready-made queries.

Each ``run_*`` function takes a session and a folder holding the stored
tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs that
store results write them under a fresh folder in the session's shared
checkpoint location. Reference SQL constants next to a query state the same
result in plain SQL over the same tables and serve as its test.
"""
