"""Predefined queries over a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that uses default settings. Any output
tables are written to a new directory under ``spark.checkpoint.dir``. Queries expressible in SQL
have a DuckDB equivalent in an adjacent ``*_SQL`` constant, and the tests compare the results.
"""
