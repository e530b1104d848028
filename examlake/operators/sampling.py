"""Deterministic sampling and resampling, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.exact import decimal_total, integer_divide, widen_count
from examlake.operators.aggregates import count_by
from examlake.operators.ordered import running_totals
from examlake.operators.skew import lookup_join, parallelism, repeat_rows
from examlake.sources.scratch import materialize

_VALUES_PER_BATCH = 1024


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) rows from each stratum of size n, with equal probability.

    Uses systematic sampling: each stratum is ordered by row hash and sampled at regular intervals
    from a random offset. Duplicate rows are collapsed into one entry with a count. Adds
    `stratum_rows` (n) and `weight`, the number of input rows each sampled row represents.
    """
    row_counts = count_by(df, df.columns, "copies")
    row_counts = row_counts.withColumn("lot", F.xxhash64(F.lit(seed), *df.columns))
    slice_id = F.shiftright("lot", 64 - (4 * parallelism(df)).bit_length())
    cumulative = running_totals(
        row_counts, strata, ["lot", *df.columns], ["copies"], slice_id
    )

    stratum_size = F.col("copies_total")
    end = F.col("copies_through")
    sample_size = integer_divide(stratum_size + one_in - 1, one_in)
    offset = F.pmod(F.xxhash64(F.lit(seed), *strata), stratum_size)

    def count_sampled_up_to(rank: Column) -> Column:
        return integer_divide(
            widen_count(rank) * widen_count(sample_size) + offset, stratum_size
        )

    sampled = cumulative.select(
        *df.columns,
        stratum_size.alias("stratum_rows"),
        (stratum_size / sample_size).alias("weight"),
        (count_sampled_up_to(end) - count_sampled_up_to(end - F.col("copies"))).alias(
            "drawn"
        ),
    )
    return repeat_rows(sampled, "drawn")


def bootstrap_means(
    df: DataFrame,
    key: str,
    value_col: str,
    num_resamples: int,
    confidence_level: float,
    seed: int,
) -> DataFrame:
    """Return `rows`, `mean` and the bootstrap interval (`lower_bound`, `upper_bound`) per key.

    In the Poisson bootstrap each row appears in a resample Poisson(1) times, so a value that
    occurs c times appears Poisson(c) times. The number of draws therefore scales with the distinct
    values, not the row count. Draws are made in batches of bounded size, each seeded by its id.
    """
    frequencies = materialize(count_by(df, [key, F.col(value_col).alias("value")]))
    group_stats = materialize(
        frequencies.groupBy(key).agg(
            F.sum("count").alias("rows"),
            (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"),
            F.ceil(F.count("*") / _VALUES_PER_BATCH).alias("batches"),
        )
    )

    def resample(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("value")
        rng = np.random.default_rng(int(batch["batch"].iloc[0]) % 2**64)
        draws = rng.poisson(batch["count"].to_numpy(), (num_resamples, len(batch)))
        sums = {
            "size": draws.sum(axis=1),
            "total": (draws * batch["value"].to_numpy()).sum(axis=1),
        }
        return pd.DataFrame(
            {key: batch[key].iloc[0], "resample": np.arange(num_resamples), **sums}
        )

    batch_id = F.xxhash64(
        F.lit(seed), key, F.pmod(F.xxhash64("value"), F.col("batches"))
    )
    key_type = df.schema[key].dataType.simpleString()
    # Decimal sums are order-independent, so reruns produce identical bounds.
    total = F.coalesce(decimal_total(F.col("total")).cast("double"), F.sum("total"))
    tail_prob = (1 - confidence_level) / 2
    bounds = (
        lookup_join(frequencies, group_stats, [key])
        .select(key, "value", "count", batch_id.alias("batch"))
        .repartition(parallelism(df), key, "batch")
        .groupBy(key, "batch")
        .applyInPandas(
            resample, f"{key} {key_type}, resample int, size bigint, total double"
        )
        .groupBy(key, "resample")
        .agg(F.try_divide(total, F.sum("size")).alias("resampled"))
        .groupBy(F.col(key).alias("_key"))
        .agg(
            F.percentile("resampled", tail_prob).alias("lower_bound"),
            F.percentile("resampled", 1 - tail_prob).alias("upper_bound"),
        )
    )
    return group_stats.join(bounds, F.col(key).eqNullSafe(F.col("_key"))).drop(
        "batches", "_key"
    )
