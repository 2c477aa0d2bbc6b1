"""Readers and writers for CSV drop folders, archived exports, Parquet tables and databases."""
