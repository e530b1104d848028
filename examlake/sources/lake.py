"""Storage locations of the data lake layers and the catalog database for their tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from examlake.concurrency import map_concurrently
from examlake.sources.delta import DeltaTable
from examlake.sources.files import list_names
from examlake.sources.scratch import create_scratch_folder
from examlake.sources.tables import Database, PartitionedTable, Table
from examlake.sources.versioned import VersionedTable

AnyPartitionedTable = PartitionedTable | DeltaTable

# Partitioning a write by this column produces one table per partition, named after its value.
TABLE_COLUMN = "table"


@dataclass(frozen=True)
class Lake:
    """A data lake with bronze, silver and gold layers on any file system configured for Spark."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str
    database_name: str
    file_format: str = "parquet"

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        database_name: str,
        file_format: str = "parquet",
    ) -> Lake:
        """Return a lake whose three layers are subdirectories of `root`."""
        layer_paths = (f"{root}/{layer}" for layer in ("bronze", "silver", "gold"))
        return cls(spark, *layer_paths, database_name, file_format)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with its own database in the cluster's shared scratch space."""
        return cls.under(
            spark, create_scratch_folder(spark), f"examlake_{uuid.uuid4().hex}"
        )

    @property
    def database(self) -> Database:
        # No tables are stored under the database location, so dropping it never deletes data.
        return Database(
            self.spark, self.database_name, f"{self.gold}/{self.database_name}.db"
        )

    def table(self, layer: str, name: str) -> Table:
        """Return the unpartitioned table `name` in the given layer."""
        table_cls = DeltaTable if self.file_format == DeltaTable.file_format else Table
        return table_cls(self.database, name, f"{layer}/{name}", self.file_format)

    def partitioned_table(
        self, layer: str, name: str, column: str
    ) -> AnyPartitionedTable:
        """Return the table `name` in the given layer, partitioned by an integer column."""
        table_cls = (
            DeltaTable
            if self.file_format == DeltaTable.file_format
            else PartitionedTable
        )
        return table_cls(
            self.database, name, f"{layer}/{name}", self.file_format, column
        )

    def table_by_year(self, layer: str, name: str) -> AnyPartitionedTable:
        """Return the table `name` in the given layer, partitioned by `year`."""
        return self.partitioned_table(layer, name, "year")

    def versioned_table(self, layer: str, name: str) -> VersionedTable:
        """Return the Parquet table `name` in the given layer, versioned on every update."""
        return VersionedTable(self.database, name, f"{layer}/{name}")

    def stored_tables(self, layers: Sequence[str] = ()) -> list[Table | VersionedTable]:
        """Discover fully written tables from the directory layout of `layers` (default: all)."""
        return [
            table
            for layer in layers or (self.bronze, self.silver, self.gold)
            for name in filter(str.isidentifier, list_names(self.spark, layer))
            for table in self._tables_in(layer, name)
            if table.is_stored()
        ]

    def register_all(self) -> None:
        """Create the database if needed and register all stored tables without modifying files."""
        self.database.create()
        map_concurrently(
            self.spark, lambda table: table.register(), self.stored_tables()
        )

    def attach(self) -> None:
        """Register all stored tables and set their database as the current one.

        This is enough to query the lake in SQL from a new session or after losing the catalog.
        """
        self.register_all()
        self.database.use()

    def superseded_folders(self) -> list[str]:
        """List old version directories from earlier runs, safe to delete once no longer read."""
        versioned = (
            table for table in self.stored_tables() if isinstance(table, VersionedTable)
        )
        return [path for table in versioned for path in table.superseded_folders()]

    def _tables_in(self, layer: str, name: str) -> Iterator[Table | VersionedTable]:
        children = list_names(self.spark, f"{layer}/{name}")
        partitions = [child.split("=", 1) for child in children if "=" in child]
        if any(map(str.isdigit, children)):
            yield self.versioned_table(layer, name)
        elif not partitions:
            yield self.table(layer, name)
        elif partitions[0][0] != TABLE_COLUMN:
            yield self.partitioned_table(layer, name, partitions[0][0])
        else:
            for column, value in partitions:
                yield Table(self.database, value, f"{layer}/{name}/{column}={value}")
