"""Predefined queries that run the library's jobs and reports on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
scratch lake under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, an equivalent
DuckDB statement of the same name is stored alongside the query; see :mod:`snaplake.queries.sql`.
"""
