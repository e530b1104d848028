"""Profile every column of a table in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.quoting import identifier
from examlake.operators.aggregates import count_by


def count_non_null(df: DataFrame) -> DataFrame:
    """Return the 1-based position, total row count and non-null count for each column."""
    counts = ", ".join(f"count({identifier(name)})" for name in df.columns)
    totals = df.selectExpr("count(*) AS row_count", f"array({counts}) AS filled")
    return totals.select(
        "row_count", F.posexplode("filled").alias("index", "filled_count")
    ).select(
        F.get(F.lit(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        "row_count",
        "filled_count",
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and mode for each column.

    All columns must be strings. Every statistic is derived from value frequencies, which are
    partially aggregated before the shuffle.
    """
    values = F.array(*map(identifier, df.columns))
    unpivoted = df.select(F.posexplode(values).alias("index", "value"))
    value = F.col("value")
    frequency = F.col("frequency")
    mode_sort_key = F.struct((-frequency).alias("rarity"), value)
    # Placeholder rows keep every column in the output even when the table is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1)
    return (
        count_by(unpivoted, ["index", "value"], "frequency")
        .union(placeholders.selectExpr("int(id)", "string(NULL)", "0L"))
        .groupBy("index")
        .agg(
            F.get(F.lit(df.columns), "index").alias("column_name"),
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(value.isNotNull(), mode_sort_key)).alias("top"),
        )
        .withColumns(
            {"top_value": F.col("top.value"), "top_count": -F.col("top.rarity")}
        )
        .drop("index", "top")
    )
