"""Reference DuckDB queries for the corpus reports that can be expressed in SQL."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path


def report_sql(report: Callable) -> str | None:
    """Return the query in `<report>.sql`, or None if the file does not exist."""
    path = Path(__file__).with_name(f"{report.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
