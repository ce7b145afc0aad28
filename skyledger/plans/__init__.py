"""Runnable jobs: each reads the tables under a folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one
``<table>.parquet`` dataset per table. Reference SQL beside a job states its
result for DuckDB over the same tables, registered as views by table name.
"""
