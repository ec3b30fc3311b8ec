"""Column functions for timestamp arithmetic, text parsing and formatting, and signal metrics."""
