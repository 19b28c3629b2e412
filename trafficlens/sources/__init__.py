"""Readers and writers: Parquet tables, the landing folder, result tables."""
