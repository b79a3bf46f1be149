"""Named queries over a directory that holds the carrier's tables as ``<table>.parquet``.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. A query that runs a
job writes the job's outputs to a new scratch directory; call the job directly to keep them. Each
``*_sql`` module provides DuckDB SQL reference implementations of the queries in the corresponding
PySpark module, and the tests compare the two.
"""
