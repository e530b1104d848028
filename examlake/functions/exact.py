"""Arithmetic without floating-point error, for use where ties and thresholds matter.

A decimal with up to 15 significant digits round-trips through a double. These functions operate
on the original decimal values, so that 0.1 + 0.2 equals 0.3.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from examlake.functions.logic import all_of

_MILLION = 1e6
_MAX_FIXED_POINT_VALUE = 1e8


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def exact_sum(terms: Sequence[Column]) -> Column:
    """Return the double nearest to the decimal sum of up to eight doubles.

    Terms with at most six decimal places are summed in fixed point as integer millionths, which
    doubles represent exactly. Other inputs fall back to slower decimal arithmetic, or to plain
    floating-point addition if they overflow the decimal type.
    """
    millionths = [F.rint(term * _MILLION) for term in terms]
    fits_fixed_point = all_of(
        (scaled / _MILLION == term) & (F.abs(term) < _MAX_FIXED_POINT_VALUE)
        for term, scaled in zip(terms, millionths)
    )
    decimal_sum = sum_columns(term.try_cast("decimal(30,15)") for term in terms).cast(
        "double"
    )
    return F.when(fits_fixed_point, sum_columns(millionths) / _MILLION).otherwise(
        F.coalesce(decimal_sum, sum_columns(terms))
    )


def decimal_total(value: Column) -> Column:
    """Aggregate: sum doubles into a decimal with scale 12, returning null on overflow.

    Units, millionths and trillionths are summed separately as whole numbers. This makes the
    result independent of row order and avoids per-row decimal arithmetic.
    """
    units = F.rint(value)
    millionths = F.rint(value * _MILLION)
    parts = {
        Decimal(1): units,
        Decimal("1e-6"): millionths - units * _MILLION,
        Decimal("1e-12"): F.rint((value - millionths / _MILLION) * _MILLION**2),
    }
    return sum_columns(
        F.sum(part).try_cast("decimal(19,0)") * unit for unit, part in parts.items()
    )


def mean_to_hundredths(value: Column, terms_per_value: int = 1) -> Column:
    """Aggregate: return the exact mean, rounded once to two decimal places, half away from zero.

    If each value is itself a sum of `terms_per_value` terms, return the mean of those terms.
    """
    total = decimal_total(value)
    count = F.count(value) * terms_per_value
    half_hundredths = integer_divide(total * 200, count)
    return F.coalesce(
        F.when(
            F.abs(F.avg(value)) < _MAX_FIXED_POINT_VALUE,
            F.round(half_hundredths / 2) / 100,
        ),
        F.round(F.avg(value) / terms_per_value, 2),
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals, truncating the quotient toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def widen_count(count: Column) -> Column:
    """Cast a count to decimal so it can be multiplied by another count without overflow."""
    return count.cast("decimal(18,0)")
