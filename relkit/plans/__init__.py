"""The registry's jobs: queries, checks, loads, removals, reports and SQL functions.

Each module offers functions of DataFrames (the logic) and, for every named job, a
``<job>_job(spark, base_dir)`` function that reads the tables stored under
``base_dir`` and returns the job's result DataFrame.
"""
