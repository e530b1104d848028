"""Change event semantics for the correction feed.

An update contains a registration's full new record; a withdrawal deletes the registration. Events
are applied in event-time order, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.operators.aggregates import max_row_by
from examlake.schema import CORE_COLUMNS
from examlake.sources.lake import Lake
from examlake.sources.tables import Table

DECISION_ORDER = ("changed_at", "correction_id")


def is_update() -> Column:
    """Return whether an event is an update. Never null."""
    return F.col("change_type").eqNullSafe("U")


def is_withdrawal() -> Column:
    """Return whether an event is a withdrawal. Never null."""
    return F.col("change_type").eqNullSafe("D")


def is_applicable() -> Column:
    """Return whether an event has a registration number and a known change type. Never null."""
    return F.col("nu_inscricao").isNotNull() & (is_update() | is_withdrawal())


def filter_applicable_changes(corrections: DataFrame) -> DataFrame:
    """Return the applicable events, with non-key record fields set to null for withdrawals."""
    key_col, *value_cols = CORE_COLUMNS
    update_values = (
        F.when(is_update(), F.col(name)).alias(name) for name in value_cols
    )
    applicable = corrections.filter(is_applicable())
    return applicable.select("change_type", *DECISION_ORDER, key_col, *update_values)


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return each registration's latest applicable change by event time. Supports streaming."""
    return max_row_by(
        filter_applicable_changes(corrections), "nu_inscricao", DECISION_ORDER
    )


def merged_corrections(lake: Lake) -> Table:
    """Return the log of changes merged into gold, kept so no later load or batch reverts them."""
    return lake.table(lake.silver, "merged_corrections")
