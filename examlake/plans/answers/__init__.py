"""Grading and analysis of the mathematics answer sheets."""
