"""Readers and writers: Parquet input tables, stored tables, CSV and uploads."""
