"""Reference SQL for the jobs, used as documentation and to test their results against DuckDB.

Each job that can be expressed in SQL has a `<job>.sql` file next to its code. The queries favour
clarity over scalability, and build on the views in `source_views.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SOURCE_VIEWS = Path(__file__).with_name("source_views.sql")


def with_source_views(query: str) -> str:
    """Prepend the shared source views to a query to form a complete statement."""
    return f"{_SOURCE_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def sql_definition(job: Callable) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_source_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )
