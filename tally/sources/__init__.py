"""Readers and writers: Parquet tables, text files, tab-separated files and sales exports."""
