"""Readers and writers: station files, JSON, SQL databases and Parquet tables."""
