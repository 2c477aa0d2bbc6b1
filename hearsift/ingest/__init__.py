"""Ingest feedback from CSV exports and staging tables into the warehouse."""
