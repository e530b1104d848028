"""Data marts: published aggregates of the gold table."""
