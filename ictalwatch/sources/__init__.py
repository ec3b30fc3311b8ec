"""Batch and streaming readers for tables, recording folders and the signal topic."""
