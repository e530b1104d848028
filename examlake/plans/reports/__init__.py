"""Descriptive reports on candidate demographics and scores."""
