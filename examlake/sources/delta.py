"""External Delta tables. Requires a session with the Delta Lake package.

Delta tracks its own schema and partitions and commits atomically, so each operation is one call.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.functions.quoting import identifier
from examlake.sources.files import list_names
from examlake.sources.tables import Transform, Table


@dataclass(frozen=True)
class DeltaTable(Table):
    """A Delta-backed `Table` that also supports `PartitionedTable` methods if `column` is set."""

    file_format: str = "delta"
    column: str | None = None

    def is_stored(self) -> bool:
        return "_delta_log" in list_names(self.spark, self.path)

    def partition_values(self) -> list[int | None]:
        return [
            value
            for (value,) in self.read_files().select(self.column).distinct().collect()
        ]

    def overwrite(self, df: DataFrame) -> None:
        self._save(df, overwriteSchema="true")

    def overwrite_partition(self, value: int, df: DataFrame) -> None:
        self.replace_partitions([value], df.withColumn(self.column, F.lit(value)))

    def replace_partitions(self, values: Iterable[int | None], df: DataFrame) -> None:
        literals = ("NULL" if value is None else value for value in values)
        predicate = " OR ".join(
            f"{identifier(self.column)} <=> {literal}" for literal in literals
        )
        self._save(df, replaceWhere=predicate or "false", mergeSchema="true")

    def rewrite(self, transform: Transform) -> None:
        self.overwrite(transform(self.read_files()))

    def register(self, schema: StructType | None = None) -> None:
        self.database.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} USING delta {self._location(self.path)}"
        )

    def _save(self, df: DataFrame, **options: str) -> None:
        writer = df.write.options(partitionOverwriteMode="static", **options)
        writer.save(self.path, self.file_format, "overwrite", partitionBy=self.column)
