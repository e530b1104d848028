"""Row-level cleaning transformations. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.logic import all_of
from examlake.functions.quoting import identifier


def empty_to_null(
    rows: DataFrame, columns: Sequence[str] | None = None, blanks: bool = False
) -> DataFrame:
    """Replace empty strings with null in `columns` (all string columns by default).

    If `blanks` is set, strings containing only spaces are also replaced.
    """
    if columns is None:
        columns = [name for name, data_type in rows.dtypes if data_type == "string"]

    def null_if_empty(name: str) -> str:
        # Replacing '' is a no-op and replacing null returns null. Unlike `nullif`, Spark knows this
        # propagates nulls, so it still pushes downstream not-null filters down to the scan.
        text_expr = f"trim({name})" if blanks else name
        return f"replace({name}, if({text_expr} = '', NULL, '')) AS {name}"

    return rows.selectExpr(
        *(
            null_if_empty(identifier(name)) if name in columns else identifier(name)
            for name in rows.columns
        )
    )


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`.

    Unlike `DataFrame.dropna`, this allows predicate pushdown to file scans.
    """
    float_cols = {
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    }
    not_null = [F.col(name).isNotNull() for name in columns]
    return rows.filter(
        all_of(not_null + [~F.isnan(name) for name in columns if name in float_cols])
    )


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, for an expensive expression used by downstream filters.

    Predicate pushdown inlines every expression a filter references. Spark cannot do that through
    a generator, so the value is computed only once per row.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[int | str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column that holds each DataFrame's key."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
