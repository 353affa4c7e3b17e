"""Readers and writers: Parquet tables, CSV extracts and named CSV output."""
