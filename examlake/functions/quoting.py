"""Quote and escape SQL identifiers and literals."""

from __future__ import annotations


def identifier(*parts: str) -> str:
    """Return a backtick-quoted, optionally qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def string_literal(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
