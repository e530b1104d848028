"""Exact statistics of the score distributions."""
