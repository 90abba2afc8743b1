"""Predefined queries that run the jobs on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Side outputs, such as converted
files, models and quarantined records, are written to a new directory under
``spark.checkpoint.dir``. Each ``<name>_sql`` module holds DuckDB reference queries for ``<name>``.
"""
