"""Find frequent keys (heavy hitters) without keeping a counter for every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.aggregates import count_by

_COUNTER_BITS = 14


def find_frequent_keys(df: DataFrame, keys: Sequence[str], support: float) -> DataFrame:
    """Return key combinations whose fraction of the rows exceeds `support`, with their `count`.

    The first pass counts rows in a fixed number of hash buckets. A frequent key pushes its bucket
    over the threshold, which at most 1 / `support` buckets can exceed, so the second pass counts
    only the keys in those buckets. There are no false negatives, and the counts are exact.
    """
    bucket = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _COUNTER_BITS)
    bucket_counts = count_by(df, [bucket.alias("counter")]).toArrow().to_pandas()
    threshold = support * int(bucket_counts["count"].sum())
    hot_buckets = bucket_counts["counter"][bucket_counts["count"] > threshold].tolist()
    return count_by(df.where(bucket.isin(hot_buckets)), keys).where(
        F.col("count") > threshold
    )
