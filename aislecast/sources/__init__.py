"""Readers and writers for Parquet tables, CSV datasets, deliveries, stored tables and reports."""
