"""Quote and escape identifiers and literals for Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column, table or database name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_identifiers(names: Iterable[str]) -> str:
    """Quote identifiers and join them with commas."""
    return ", ".join(map(quoted, names))


def literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or NULL for None."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
