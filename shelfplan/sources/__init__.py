"""Readers: Parquet table folders, pipe-separated extract files, JSON payloads."""
