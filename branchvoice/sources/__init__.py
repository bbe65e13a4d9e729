"""Readers and writers for Parquet tables, CSV files, JSON responses and the warehouse."""
