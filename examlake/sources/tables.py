"""External tables: data directories that are registered in the catalog but not managed by it.

Every change is a standard Spark write or catalog command, so reading by path and reading through
the catalog return the same rows, and no stale copies are left behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.functions.quoting import identifier, string_literal
from examlake.sources.files import (
    list_names,
    locate,
    qualify_path,
    read_json,
    write_json,
)
from examlake.sources.writing import overwrite_folder, overwrite_partitions

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PLACEHOLDER_MARKER = "_standing_in.json"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Database:
    """A namespace in the session's catalog."""

    spark: SparkSession
    name: str
    location: str

    def create(self) -> None:
        """Create the database if it does not exist."""
        location = string_literal(qualify_path(self.spark, self.location))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} LOCATION {location}"
        )

    def use(self) -> None:
        """Set this as the current database so that SQL can use unqualified table names."""
        self.spark.sql(f"USE {identifier(self.name)}")


@dataclass(frozen=True)
class Table:
    """An unpartitioned external table."""

    database: Database
    name: str
    path: str
    file_format: str = "parquet"

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def full_name(self) -> str:
        """The quoted, fully qualified table name, independent of the current database."""
        return identifier(self.database.name, self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.full_name)

    def read_files(self) -> DataFrame:
        """Read the table by path. It does not need to be registered."""
        return self.spark.read.load(self._current_folder(), self.file_format)

    def is_stored(self) -> bool:
        """Return whether the table exists in storage, regardless of catalog registration."""
        names = list_names(self.spark, self._current_folder())
        return any(name.endswith(f".{self.file_format}") for name in names)

    def stored_schema(self) -> StructType:
        """Return the schema of the data files."""
        return self.read_files().schema

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        overwrite_folder(df, self.path, self.file_format)
        if self.is_half_rewritten():
            overwrite_folder(self.spark.range(0), self._stand_in, self.file_format)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed, and register it."""
        df.write.save(
            self._current_folder(), self.file_format, "append", self._partitioning
        )
        self.register(df.schema)

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite and re-register the table, then read it back through the catalog."""
        self.overwrite(df)
        self.register_anew(df.schema)
        return self.read()

    def rewrite(self, transform: Transform) -> None:
        """Rewrite the table by applying `transform`, keeping it readable throughout.

        The result is written to a sibling staging directory, which serves reads until the data
        has been copied back to the table's path.
        """
        if self.is_half_rewritten():
            self._copy_home()
        df = transform(self.read_files())
        overwrite_folder(df, self._stand_in, self.file_format)
        write_json(
            self.spark, f"{self._stand_in}/{_PLACEHOLDER_MARKER}", {"for": self.name}
        )
        self._copy_home()
        fs, staging_path = locate(self.spark, self._stand_in)
        fs.delete(staging_path, True)

    def is_half_rewritten(self) -> bool:
        """Return whether a rewrite was interrupted while the staging directory was active."""
        return bool(read_json(self.spark, f"{self._stand_in}/{_PLACEHOLDER_MARKER}"))

    def drop(self) -> None:
        """Drop the table from the catalog if it exists, keeping its data files."""
        if self._catalog_entry().get("Type", "EXTERNAL") != "EXTERNAL":
            raise ValueError(
                f"{self.full_name} is not external: dropping it could delete data"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")

    def register_anew(self, schema: StructType | None = None) -> None:
        """Drop any existing catalog entry and register the table again."""
        self.drop()
        self.register(schema)

    def register(self, schema: StructType | None = None) -> None:
        """Create or update the table's catalog entry.

        Pass the schema that was just written to avoid inferring it from the files.
        """
        fields = schema or self.stored_schema()
        columns = [(field.name, field.dataType.simpleString()) for field in fields]
        location = qualify_path(self.spark, self._current_folder())
        entry = self._catalog_entry()
        if entry and self._update_entry(entry, columns, location):
            return
        if entry:
            self.drop()
        self.database.create()
        partition_by = (
            f"PARTITIONED BY ({identifier(self._partitioning)})"
            if self._partitioning
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.full_name} ({_columns_to_ddl(columns)}) "
            f"USING {identifier(self.file_format)} {partition_by} LOCATION {string_literal(location)}"
        )

    def _update_entry(
        self, entry: dict[str, str], columns: list[tuple[str, str]], location: str
    ) -> bool:
        """Update the entry in place to keep the table available. Return False if not possible."""
        if (entry.get("Type"), entry.get("Provider")) != ("EXTERNAL", self.file_format):
            return False
        current_cols, target_cols = (
            [column for column in dtypes if column[0] != self._partitioning]
            for dtypes in (self.read().dtypes, columns)
        )
        has_moved = entry["Location"] != location
        if target_cols[: len(current_cols)] != current_cols or (
            has_moved and self._partitioning
        ):
            return False
        if new_cols := target_cols[len(current_cols) :]:
            self._alter(f"ADD COLUMNS ({_columns_to_ddl(new_cols)})")
        if has_moved:
            self._alter(f"SET LOCATION {string_literal(location)}")
        self.spark.catalog.refreshTable(self.full_name)
        return True

    @property
    def _partitioning(self) -> str | None:
        return None

    @property
    def _stand_in(self) -> str:
        return f"{self.path}.rewritten"

    def _current_folder(self) -> str:
        return self._stand_in if self.is_half_rewritten() else self.path

    def _copy_home(self) -> None:
        staged_df = self.read_files()
        self.register(staged_df.schema)
        overwrite_folder(staged_df, self.path, self.file_format)
        write_json(self.spark, f"{self._stand_in}/{_PLACEHOLDER_MARKER}", {})
        self.register(staged_df.schema)

    def _catalog_entry(self) -> dict[str, str]:
        """Return catalog metadata such as "Location", or an empty dict if not registered."""
        if not self.spark.catalog.tableExists(self.full_name):
            return {}
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name}").collect()
        return {row.col_name: row.data_type for row in details}

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name} {clause}")


@dataclass(frozen=True)
class PartitionedTable(Table):
    """An external table partitioned by an integer column."""

    column: str = "year"

    def read_files(self) -> DataFrame:
        return self.spark.read.load(self.path, self.file_format, self.stored_schema())

    def is_stored(self) -> bool:
        return bool(self.partition_values())

    def stored_schema(self) -> StructType:
        """Return the merged schema of all partitions, with the partition column last."""
        merged_df = self.spark.read.load(self.path, self.file_format, mergeSchema=True)
        return StructType(list(merged_df.drop(self.column).schema)).add(
            self.column, "integer"
        )

    def partition_values(self) -> list[int | None]:
        """Return the partition values parsed from the directory names."""
        name_parts = (name.partition("=") for name in list_names(self.spark, self.path))
        raw_values = (value for column, _, value in name_parts if column == self.column)
        return [
            None if value == _NULL_PARTITION else int(value) for value in raw_values
        ]

    def overwrite(self, df: DataFrame) -> None:
        overwrite_partitions(df, self.path, self.file_format, self.column)
        if not self.is_stored():
            self._write_columns_only(df, None)

    def overwrite_partition(self, value: int, df: DataFrame) -> None:
        """Overwrite a single partition, leaving the files of other partitions untouched."""
        self.replace_partitions([value], df.withColumn(self.column, F.lit(value)))

    def replace_partitions(self, values: Iterable[int | None], df: DataFrame) -> None:
        """Replace the partitions in `values` with `df`, which may be derived from this table.

        Spark stages the new files and commits them only after all tasks succeed, so a failed job
        leaves the table unchanged.
        """
        files_before = {
            value: list_names(self.spark, self._folder(value)) for value in values
        }
        overwrite_partitions(
            df, self.path, self.file_format, self.column, keep_others=True
        )
        for value, files in files_before.items():
            if list_names(self.spark, self._folder(value)) == files:
                self._write_columns_only(df, value)

    def rewrite(self, transform: Transform) -> None:
        df = transform(self.read_files())
        self.replace_partitions(self.partition_values(), df)
        self.register(df.schema)

    def register(self, schema: StructType | None = None) -> None:
        super().register(schema)
        self.spark.sql(f"REPAIR TABLE {self.full_name} SYNC PARTITIONS")

    @property
    def _partitioning(self) -> str:
        return self.column

    def _folder(self, value: int | None) -> str:
        return (
            f"{self.path}/{self.column}={_NULL_PARTITION if value is None else value}"
        )

    def _write_columns_only(self, df: DataFrame, value: int | None) -> None:
        """Write a schema-only partition, as partitioned writes never create or clear empty ones."""
        overwrite_folder(
            df.drop(self.column).limit(0), self._folder(value), self.file_format
        )


def null_safe_isin(column: str, values: list[int | None]) -> Column:
    """Build a null-safe IN filter on an integer column that supports predicate pushdown."""
    in_list = ", ".join(str(value) for value in values if value is not None)
    predicate = (
        F.expr(f"{identifier(column)} IN ({in_list})") if in_list else F.lit(False)
    )
    return predicate | F.col(column).isNull() if None in values else predicate


def _columns_to_ddl(columns: Iterable[tuple[str, str]]) -> str:
    return ", ".join(f"{identifier(name)} {data_type}" for name, data_type in columns)
