"""Readers and writers: Parquet tables, text and delimited files, messages."""
