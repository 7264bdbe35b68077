"""Readers and writers: published Parquet tables, text files, databases and file layouts."""
