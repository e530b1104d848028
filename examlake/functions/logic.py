"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return reduce(
        operator.add, (cond.eqNullSafe(True).cast("int") for cond in conditions)
    )


def first_true_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if there is none."""
    return F.coalesce(
        *(F.when(cond, label) for label, cond in conditions.items()), F.lit(default)
    )
