"""Readers and writers: Parquet tables, delimited text, zipped releases and tab-separated files."""
