"""Built-in queries. Each takes a Spark session and a directory of ``<table>.parquet`` tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Where a query can be
expressed in plain SQL, the equivalent DuckDB statement is defined next to it as ``<QUERY>_SQL``,
and the tests compare their results.
"""
