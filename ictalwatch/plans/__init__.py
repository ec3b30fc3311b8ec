"""Named queries: each takes a Spark session and a directory of input tables, runs one job with its default
parameters, and returns the result.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in SQL,
``sql/`` holds an independent DuckDB reference implementation, which the tests compare it against.
"""
