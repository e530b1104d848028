"""Inspect and parse delivered files, provided as lines of raw bytes."""
