"""Run the exam data jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from examlake.jobs import discover_jobs
from examlake.plans.corrections.erasure import erase_withdrawn
from examlake.plans.corrections.merge import merge_corrections
from examlake.plans.layers.gold import cluster_gold, load_gold_year
from examlake.plans.layers.intake import ingest_deliveries
from examlake.plans.layers.refresh import refresh
from examlake.plans.layers.silver import YearlyFiles, load_silver
from examlake.plans.marts.published import ALL_MARTS, STANDARD_MARTS, publish_marts
from examlake.schema import YEARS
from examlake.session import build_session
from examlake.sources.dataset import read_corrections, read_source
from examlake.sources.delimited import Dialect
from examlake.sources.importing import import_table
from examlake.sources.lake import Lake
from examlake.streaming.silver import (
    start_malformed_feed,
    start_silver_feed,
    stream_delimited,
)

_LAYERS = ("bronze", "silver", "gold")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("examlake").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:33} {inspect.getdoc(job).splitlines()[0]}")


def _import_source_table(options: argparse.Namespace) -> None:
    """Import delimited files into a source table, or files of any format into delivery_lines."""
    spark = build_session()
    dialect = _build_dialect(options)
    import_table(
        spark, options.path, options.data, options.table, dialect, options.append
    )


def _run_job(options: argparse.Namespace) -> None:
    """Run one job on a folder of source tables."""
    job = discover_jobs()[options.job]
    has_lake_args = options.lake or any(getattr(options, layer) for layer in _LAYERS)
    if has_lake_args and "lake" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} reads only the source tables, so it takes no --lake"
        )
    job_kwargs = {"lake": _build_lake(options)} if has_lake_args else {}
    _write_or_show(job(build_session(), options.data, **job_kwargs), options)


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild silver, gold and the marts from the yearly files in bronze."""
    refresh(
        _build_lake(options),
        options.years,
        _build_yearly_files(options),
        options.marts,
        options.resume,
    ).show()


def _load_year(options: argparse.Namespace) -> None:
    """Load one yearly file into silver and overwrite only that year in gold."""
    lake = _build_lake(options)
    load_gold_year(
        lake,
        options.year,
        load_silver(lake, options.year, _build_yearly_files(options)).read(),
    )


def _load_deliveries(options: argparse.Namespace) -> None:
    """Ingest delivered files, with all their columns, into silver and one year of gold."""
    lake = _build_lake(options)
    ingest_deliveries(
        lake, options.year, read_source(lake.spark, options.data, "delivery_lines")
    )


def _erase_withdrawn(options: argparse.Namespace) -> None:
    """Erase the withdrawn registrations from silver and gold, and republish the stored marts."""
    lake = _build_lake(options)
    erase_withdrawn(lake, read_corrections(lake.spark, options.data))


def _merge_corrections(options: argparse.Namespace) -> None:
    """Merge the corrections in a folder of source tables into the stored gold table."""
    lake = _build_lake(options)
    merge_corrections(lake, read_corrections(lake.spark, options.data))


def _publish_marts(options: argparse.Namespace) -> None:
    """Recompute the marts from the stored gold table, e.g. after a merge or a yearly load."""
    publish_marts(_build_lake(options), options.marts)


def _cluster_gold(options: argparse.Namespace) -> None:
    """Rewrite the stored gold table sorted by state and city."""
    cluster_gold(_build_lake(options))


def _run_sql(options: argparse.Namespace) -> None:
    """Register the lake's tables and run one SQL statement on them."""
    lake = _build_lake(options)
    lake.attach()
    _write_or_show(lake.spark.sql(options.statement), options)


def _list_superseded_versions(options: argparse.Namespace) -> None:
    """List the folders of superseded versions of the live marts without deleting them."""
    for folder in _build_lake(options).superseded_folders():
        print(folder)


def _stream_silver(options: argparse.Namespace) -> None:
    """Append each delimited file in a landing folder to silver exactly once."""
    lake = _build_lake(options)
    stream_df = stream_delimited(
        lake.spark, options.landing, dialect=_build_dialect(options)
    )
    query_starters = (start_silver_feed, start_malformed_feed)
    for query in [start(stream_df, lake, options.interval) for start in query_starters]:
        query.awaitTermination()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.save(options.output, options.format, "errorifexists")
    else:
        df.show(options.rows, truncate=40)


def _build_lake(options: argparse.Namespace) -> Lake:
    overrides = {layer: getattr(options, layer) for layer in _LAYERS}
    if not options.lake and not all(overrides.values()):
        raise SystemExit("give --lake, or all of --bronze, --silver and --gold")
    layer_paths = (
        path or f"{options.lake}/{layer}" for layer, path in overrides.items()
    )
    return Lake(build_session(), *layer_paths, options.database, options.format)


def _build_dialect(options: argparse.Namespace) -> Dialect:
    return Dialect(options.separator, options.encoding, options.multiline)


def _build_yearly_files(options: argparse.Namespace) -> YearlyFiles:
    return YearlyFiles(
        options.file_pattern, _build_dialect(options), options.blank_is_null
    )


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("--lake", help="folder that holds bronze, silver and gold")
    for layer in _LAYERS:
        lake_parser.add_argument(
            f"--{layer}", help=f"the {layer} folder, if it lies elsewhere"
        )
    lake_parser.add_argument(
        "--database", default="exam", help="catalog database (default: exam)"
    )
    lake_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "delta")
    )

    dialect_parser = argparse.ArgumentParser(add_help=False)
    dialect_parser.add_argument("--separator", default=Dialect.separator)
    dialect_parser.add_argument("--encoding", default=Dialect.encoding)
    dialect_parser.add_argument(
        "--multiline", action="store_true", help="values may hold line breaks"
    )

    files_parser = argparse.ArgumentParser(add_help=False, parents=[dialect_parser])
    files_parser.add_argument(
        "--file-pattern", default=YearlyFiles.name_pattern, help="name with {year}"
    )
    files_parser.add_argument(
        "--blank-is-null", action="store_true", help="treat spaces as missing"
    )

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder of the source tables"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--output", help="new folder for the whole result")
    output_parser.add_argument(
        "--rows", type=int, default=30, help="rows to show without --output"
    )

    marts_parser = argparse.ArgumentParser(add_help=False)
    marts_parser.set_defaults(marts=STANDARD_MARTS)
    marts_parser.add_argument(
        "--all-marts", dest="marts", action="store_const", const=ALL_MARTS
    )

    parser = argparse.ArgumentParser(prog="examlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for name, command, parents in (
        ("list", _list_jobs, []),
        ("import", _import_source_table, [data_parser, dialect_parser]),
        ("run", _run_job, [data_parser, lake_parser, output_parser]),
        ("sql", _run_sql, [lake_parser, output_parser]),
        ("refresh", _refresh, [lake_parser, files_parser, marts_parser]),
        ("load-year", _load_year, [lake_parser, files_parser]),
        ("load-deliveries", _load_deliveries, [data_parser, lake_parser]),
        ("merge", _merge_corrections, [data_parser, lake_parser]),
        ("erase", _erase_withdrawn, [data_parser, lake_parser]),
        ("publish-marts", _publish_marts, [lake_parser, marts_parser]),
        ("cluster-gold", _cluster_gold, [lake_parser]),
        ("superseded", _list_superseded_versions, [lake_parser]),
        ("stream-silver", _stream_silver, [lake_parser, dialect_parser]),
    ):
        commands[name] = subparsers.add_parser(
            name, parents=parents, help=command.__doc__
        )
        commands[name].set_defaults(command=command)

    commands["import"].add_argument(
        "table", help="such as corrections or microdata_<year>"
    )
    commands["import"].add_argument("path", help="a file or a folder of files")
    commands["import"].add_argument(
        "--append", action="store_true", help="add to the table"
    )
    commands["run"].add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    commands["sql"].add_argument(
        "statement", help="such as 'SELECT * FROM mart_age_sex'"
    )
    commands["refresh"].add_argument("--years", type=int, nargs="+", default=YEARS)
    commands["refresh"].add_argument(
        "--resume", action="store_true", help="continue the last one"
    )
    commands["load-year"].add_argument("year", type=int)
    commands["load-deliveries"].add_argument("year", type=int)
    commands["stream-silver"].add_argument(
        "landing", help="folder in which the files arrive"
    )
    commands["stream-silver"].add_argument(
        "--interval", help="keep running, such as '1 minute'"
    )
    return parser
