"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables of :class:`aislecast.sources.tables.RetailTables`. Each
``*_sql`` module provides DuckDB reference queries used to test the corresponding job module.
"""
