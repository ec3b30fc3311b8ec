"""Idempotent writers for Parquet tables, the analysis store, CSV files and the signal topic."""
