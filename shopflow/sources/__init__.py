"""Readers and writers: Parquet tables, text, CSV and JSON files, catalog tables, JDBC."""
