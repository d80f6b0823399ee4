"""Readers: named Parquet tables, files by suffix, and landing folders of raw files."""
