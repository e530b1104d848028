"""Run one of the corpus reports, and show it or store it as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from examlake.llm.jobs import REPORTS
from examlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected report."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="examlake.llm", description=__doc__)
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("--data", required=True, help="folder of the source tables")
    parser.add_argument("--output", help="new folder for the whole result")
    options = parser.parse_args(argv)
    result = reports[options.report](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output, "errorifexists")
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
