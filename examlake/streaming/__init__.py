"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and a `Lake` and returns the running query. When
restarted on the same lake, it resumes where it stopped without losing or duplicating rows. Entry
points that take `(spark, data_dir)` process all available data and return the stored result.
"""
