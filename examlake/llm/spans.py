"""Helpers for half-open `[start, end)` spans within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans that have the same `keys`."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        spans.select(*keys, "start", "end", starts_run.cast("int").alias("opens"))
        .withColumn("run", F.sum("opens").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect the merged spans of each `doc_id` into a sorted `spans` array."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return (
        merge_spans(spans, "doc_id").groupBy("doc_id").agg(sorted_spans.alias("spans"))
    )


def total_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def slice_span(data: Column, start: Column, end: Column) -> Column:
    """Extract the `[start, end)` slice of a binary column."""
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
