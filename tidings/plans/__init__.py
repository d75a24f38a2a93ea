"""Runnable jobs: each reads the tables in a folder and returns or writes results.

``batch`` holds read-only reports and transformations of one folder of
tables; ``jobs`` holds the jobs that write tables (backfills, ingestion,
merges, summaries).
"""
