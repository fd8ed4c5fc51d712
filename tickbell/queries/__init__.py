"""Named queries: each takes ``(spark, data_dir)`` and runs one job over a folder of stored tables.

Jobs write any output to a new folder under ``spark.checkpoint.dir``. Each module has a matching
``*_sql`` module with DuckDB reference queries, which the tests use to verify the results.
"""
