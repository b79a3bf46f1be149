"""Readers and writers for Parquet tables, CSV files, raw exports and the scanner feed."""
