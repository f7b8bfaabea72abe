"""Predefined jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet input tables (see :mod:`spokeflow.sources.inputs`). Jobs that
write tables use a new scratch warehouse and return the stored rows. Each module has a matching
``*_sql.py`` with DuckDB reference queries, which the tests use to verify the results.
"""
