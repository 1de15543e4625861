"""Readers and writers: Parquet tables, delimited text, saved model units."""
