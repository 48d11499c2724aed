"""Readers for the raw inputs: Parquet tables, CSV files, lookup tables and paginated listings."""
