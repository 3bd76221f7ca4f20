"""Predefined jobs and reports over a data directory, each a function of `(spark, data_dir)`.

Queries that write tables use a new directory under `spark.checkpoint.dir` and return the written
data. Where a result can be expressed in SQL, a DuckDB query next to the function provides an
independent reference implementation, and the tests compare the two.
"""
