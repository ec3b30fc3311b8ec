"""Batch jobs: entry points that take input and output locations, run operators and write tables."""
