"""Validation, profiling and cleaning of raw records."""
