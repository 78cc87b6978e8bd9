"""Readers and writers for Parquet tables, raw CSV files, processed CSV tables and incrementally updated tables."""
