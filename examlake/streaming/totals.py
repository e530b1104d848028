"""Persisted running totals, updated exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.sources.versioned import VersionedTable


def add_to_totals(
    totals_table: VersionedTable,
    sums_df: DataFrame,
    batch_id: int,
    group_keys: Sequence[str],
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Merge one batch's aggregates into the stored totals by summing every non-key column.

    The `derived_columns`, such as means, are computed from the new totals and stored with them.
    """
    latest_version = totals_table.latest()
    if latest_version is None or latest_version.note["batch_id"] < batch_id:
        if latest_version:
            sum_exprs = [
                F.sum(name).alias(name)
                for name in sums_df.columns
                if name not in group_keys
            ]
            sums_df = (
                sums_df.union(totals_table.read().select(sums_df.columns))
                .groupBy(*group_keys)
                .agg(*sum_exprs)
            )
        totals_table.publish(
            sums_df.withColumns(dict(derived_columns or {})), batch_id=batch_id
        )
    elif latest_version.note["batch_id"] == batch_id:
        # A batch replayed after a restart is already in the totals, but it must still be
        # computed for the query to rebuild its state.
        sums_df.write.format("noop").mode("overwrite").save()
        totals_table.register()
    else:
        raise ValueError(
            f"{totals_table.path} is ahead of its stream, whose progress has been lost"
        )
