"""Read and write delimited text with a header row, the format of the published yearly files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.schema import text_schema

# Corrupt record column: the raw line if its field count differs from the header's, otherwise null.
MALFORMED = "_malformed"


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    Set `multiline` only if quoted values contain line breaks, because Spark cannot split such a
    file across tasks.
    """

    separator: str = ";"
    encoding: str = "UTF-8"
    multiline: bool = False

    def options(self) -> dict[str, str | bool]:
        """Return Spark CSV options that preserve field values exactly."""
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "multiLine": self.multiline,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            # Fail on a header mismatch instead of mapping fields by position.
            "enforceSchema": False,
            # Spark only detects a wrong field count when it parses the whole line.
            "columnPruning": False,
            "columnNameOfCorruptRecord": MALFORMED,
        }


def read_header_columns(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> list[str]:
    """Return the lowercase column names from the header of a file, or one file in a directory."""
    return [
        name.lower()
        for name in spark.read.options(**dialect.options()).csv(path).columns
    ]


def read_delimited(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a delimited file or directory, with lowercase column names and empty fields as null.

    Without a schema, names come from the header and every column is a string. Types are never
    inferred, as that would scan the input twice and strip leading zeros from codes. A malformed
    line fails the read.
    """
    df = spark.read.options(**dialect.options()).csv(
        path, schema=schema, mode="FAILFAST"
    )
    return df.toDF(*(name.lower() for name in df.columns))


def read_with_malformed(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Like `read_delimited`, but keep malformed lines and capture them in the `MALFORMED` column."""
    schema = text_schema([*read_header_columns(spark, path, dialect), MALFORMED])
    return spark.read.options(**dialect.options()).csv(path, schema=schema)


def filter_well_formed(df: DataFrame) -> DataFrame:
    """Drop malformed rows and the `MALFORMED` column, if present."""
    if MALFORMED not in df.columns:
        return df
    return df.filter(F.isnull(MALFORMED)).drop(MALFORMED)


def malformed(df: DataFrame) -> DataFrame:
    """Return the `first_field` and raw `line_text` of each malformed row."""
    return df.filter(F.isnotnull(MALFORMED)).select(
        df[0].alias("first_field"), F.col(MALFORMED).alias("line_text")
    )


def write_delimited(df: DataFrame, path: str, dialect: Dialect = Dialect()) -> None:
    """Append a DataFrame to a directory as delimited files, each with a header row."""
    df.write.options(**dialect.options()).csv(path, mode="append")
