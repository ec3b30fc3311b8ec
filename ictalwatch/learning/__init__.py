"""Thresholds, calibrations and models fitted to the stored scores and to signal segments."""
