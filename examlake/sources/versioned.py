"""Versioning for small catalog tables that are frequently replaced during concurrent reads."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from examlake.sources.files import list_names, locate, read_json, write_json
from examlake.sources.tables import Database, Table

# A version is deleted after this many further updates, so readers must finish before then.
RETAINED_VERSIONS = 5

_COMMIT_MARKER = "_finished.json"


class Version(NamedTuple):
    """A committed version and its commit metadata."""

    number: int
    note: dict[str, Any]


@dataclass(frozen=True)
class VersionedTable:
    """A table where each update writes a new directory and commit marker, then repoints the catalog.

    An instance only deletes old versions that it wrote itself.
    """

    database: Database
    name: str
    path: str
    _written: list[str] = field(default_factory=list, init=False, compare=False)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in sorted(self._numbers(), reverse=True):
            metadata = read_json(
                self.database.spark, f"{self._table(number).path}/{_COMMIT_MARKER}"
            )
            if metadata is not None:
                return Version(number, metadata)
        return None

    def is_stored(self) -> bool:
        """Return whether a committed version exists, regardless of catalog registration."""
        return self.latest() is not None

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later updates do not change its contents."""
        return self._newest_table().read_files()

    def publish(self, df: DataFrame, **metadata: Any) -> None:
        """Commit `df` as the next version, overwriting any partial output of a failed attempt."""
        latest = self.latest()
        table = self._table(latest.number + 1 if latest else 1)
        table.overwrite(df)
        write_json(table.spark, f"{table.path}/{_COMMIT_MARKER}", metadata)
        table.register(df.schema)
        self._written.append(table.path)
        if len(self._written) > RETAINED_VERSIONS:
            fs, oldest_path = locate(table.spark, self._written.pop(0))
            fs.delete(oldest_path, True)

    def register(self) -> None:
        """Point the catalog entry at the latest version."""
        self._newest_table().register()

    def superseded_folders(self) -> list[str]:
        """Return the directories of all versions older than the latest."""
        latest = self.latest()
        older_versions = (
            number for number in self._numbers() if latest and number < latest.number
        )
        return [self._table(number).path for number in older_versions]

    def _newest_table(self) -> Table:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published in {self.path} yet")
        return self._table(latest.number)

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in list_names(self.database.spark, self.path)
            if name.isdigit()
        ]

    def _table(self, number: int) -> Table:
        return Table(self.database, self.name, f"{self.path}/{number:08d}")
