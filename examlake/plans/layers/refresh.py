"""Resumable refresh of silver, gold and the published marts from the yearly files."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from examlake.concurrency import map_concurrently
from examlake.plans.layers.gold import gold_table, promote_to_gold
from examlake.plans.layers.silver import YearlyFiles, load_silver, silver_table
from examlake.plans.marts.published import STANDARD_MARTS, Mart
from examlake.schema import YEARS
from examlake.sources.files import fingerprint_path, read_json, write_json
from examlake.sources.lake import Lake
from examlake.sources.summaries import summary_frame
from examlake.sources.tables import Table

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "table_name string, finished_in_run int, column_count int, row_count bigint"
)


class _PublishedTable(NamedTuple):
    table_name: str
    finished_in_run: int
    column_count: int
    row_count: int

    @property
    def version(self) -> str:
        return f"{self.table_name} of run {self.finished_in_run}"


@dataclass(frozen=True)
class _RefreshRun:
    """A single refresh attempt. Resumed attempts keep the original `refresh_id`."""

    refresh_id: str
    number: int

    @classmethod
    def begin(cls, lake: Lake, resume: bool) -> _RefreshRun:
        path = f"{lake.gold}/_refresh.json"
        last_run = read_json(lake.spark, path) if resume else None
        run = (
            cls(last_run["refresh_id"], last_run["number"] + 1)
            if last_run
            else cls(uuid.uuid4().hex, 1)
        )
        write_json(lake.spark, path, asdict(run))
        return run

    def ensure(
        self, table: Table, source_version: str, build: Callable[[], object]
    ) -> _PublishedTable:
        """Build the table, unless this refresh already built it from the same source version.

        The completion marker is written last and stored in the table's directory, where any
        overwrite deletes it first. A partially written table therefore never has a marker.
        """
        marker_path = f"{table.path}/_finished.json"
        marker = read_json(table.spark, marker_path)
        if marker and (marker["refresh_id"], marker["source"]) == (
            self.refresh_id,
            source_version,
        ):
            logger.info("keeping %s from run %d", table.name, marker["number"])
            table.register()
        else:
            logger.info("building %s from %s", table.name, source_version)
            build()
            marker = {**asdict(self), "source": source_version}
            write_json(table.spark, marker_path, marker)
        df = table.read_files()
        return _PublishedTable(
            table.name, marker["number"], len(df.columns), df.count()
        )


def refresh(
    lake: Lake,
    years: Sequence[int] = YEARS,
    files: YearlyFiles = YearlyFiles(),
    marts: Sequence[Mart] = STANDARD_MARTS,
    resume: bool = False,
) -> DataFrame:
    """Publish a silver table per year, gold from the latest year, and the marts from gold.

    With `resume`, continue the lake's last refresh: completed tables are not rebuilt unless their
    source has changed.

    Returns a row per table with the run that finished it and its size as read back from storage.
    """
    run = _RefreshRun.begin(lake, resume)
    lake.database.create()

    def ensure_silver(year: int) -> _PublishedTable:
        fingerprint = fingerprint_path(lake.spark, files.path(lake, year))
        load = partial(load_silver, lake, year, files)
        return run.ensure(
            silver_table(lake, year), f"{fingerprint}, read as {files}", load
        )

    silver_by_year = dict(
        zip(years, map_concurrently(lake.spark, ensure_silver, years))
    )

    latest_year = max(years)
    promote = partial(promote_to_gold, lake, latest_year)
    gold = run.ensure(gold_table(lake), silver_by_year[latest_year].version, promote)

    def ensure_mart(mart: Mart) -> _PublishedTable:
        return run.ensure(mart.table(lake), gold.version, partial(mart.publish, lake))

    published = [
        *silver_by_year.values(),
        gold,
        *map_concurrently(lake.spark, ensure_mart, marts),
    ]
    return summary_frame(lake.spark, published, _REPORT_SCHEMA)
