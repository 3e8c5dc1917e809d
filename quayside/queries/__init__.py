"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use a new scratch lakehouse. Where a result can be expressed in plain SQL,
`sql/` holds an independent DuckDB reference query that the tests compare against.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_expected_sql(name: str) -> str:
    """Return the runnable DuckDB SQL that produces a query's expected result."""
    return prepend_shared_ctes(_read_sql_file(name))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, which derive curated tables from raw rows, to a DuckDB statement.

    Raw rows are read from the raw tables unless the statement's first line specifies another source,
    as in `-- source: uploads`.
    """
    source_match = re.match(r"-- source: (\w+)", statement)
    raw_ctes = _read_sql_file(
        f"shared/rows_of_{source_match[1] if source_match else 'files'}"
    )
    return f"WITH\n{raw_ctes},\n{_read_sql_file('shared/verdicts')}\nSELECT * FROM (\n{statement}\n)"


def _read_sql_file(name: str) -> str:
    return (
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()
    )
