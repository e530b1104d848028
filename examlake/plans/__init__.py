"""Batch jobs.

Each module contains DataFrame transformations and entry points that take `(spark, data_dir)` and
apply them to the source tables in that directory. Entry points that write tables also accept a
`Lake`, and default to a new scratch lake.
"""
