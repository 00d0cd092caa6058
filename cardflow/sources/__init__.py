"""Readers of the stored tables, the CSV file source, versioned Parquet tables
with atomic replace, and small file-system helpers."""
