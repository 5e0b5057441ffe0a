"""Readers and writers for folders, Parquet tables, CSV files and stored web pages."""
