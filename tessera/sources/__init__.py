"""Readers and writers: declared schemas, Parquet tables, text layouts and JSON responses."""
