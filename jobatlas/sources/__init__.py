"""Readers and writers for landed API pages, CSV files, keyed Parquet tables and JDBC databases."""
