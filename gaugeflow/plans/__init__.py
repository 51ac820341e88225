"""Named queries over a directory of the service's tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output use a new directory under ``spark.checkpoint.dir``. The accompanying ``.sql`` files contain
equivalent DuckDB queries, which the tests use as reference implementations.
"""
