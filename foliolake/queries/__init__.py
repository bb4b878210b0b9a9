"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that write tables use a new scratch
lakehouse under the session's shared directory; use the jobs in ``foliolake.plans`` to write to persistent
storage. Each ``*_SQL`` constant is an equivalent DuckDB query, and the tests compare the two results.
"""
