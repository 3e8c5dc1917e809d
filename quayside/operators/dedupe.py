"""Deduplication by key that tolerates hot keys, such as null or a repeatedly resent row.

All operators keep the greatest row by `precedence`, breaking ties by the remaining columns in table
order. Nulls sort lowest, NaN sorts highest and strings compare by code point. This is a total order,
so the result is deterministic regardless of input order or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from quayside.functions.sql_text import literal, join_identifiers, quoted
from quayside.operators.rules import REJECT_REASONS
from quayside.operators.skew import split_off_hot_keys
from quayside.operators.upsert import has_complete_key
from quayside.scratch import materialize

DUPLICATES = "duplicates"


def duplicate_reason(key: Sequence[str]) -> str:
    """Return the reject reason for a row that is a duplicate on `key`."""
    return "duplicate:" + ",".join(key)


def deduplicate(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top-ranked row for each key, treating nulls in a key as equal.

    `within` names columns, such as the source file, that scope the deduplication. Spark also applies
    the limit of one row per key map-side, so a hot key doesn't skew the shuffle.
    """
    group_cols = [*key, *within]
    return (
        rows.withColumn("_place", expr(_place(rows, group_cols, precedence)))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_with_counts(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Like `deduplicate`, but add a `duplicates` column counting the rows dropped for each key."""
    group_cols = [*key, *within]
    top_row = expr(
        f"max(struct({join_identifiers(_ranking_columns(rows, group_cols, precedence))})) AS _winner"
    )
    columns = [
        quoted(name) if name in group_cols else f"_winner.{quoted(name)}"
        for name in rows.columns
    ]
    return (
        rows.groupBy(*group_cols)
        .agg(top_row, expr(f"count(*) - 1 AS {DUPLICATES}"))
        .selectExpr(*columns, DUPLICATES)
    )


def deduplicate_non_null_keys(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Like `deduplicate`, but keep all rows that have a null in any key column."""
    has_key = has_complete_key(key)
    return deduplicate(rows.filter(has_key), key, precedence, within).union(
        rows.filter(~has_key)
    )


def mark_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Mark all but the top-ranked row for each key as duplicates, overwriting their reject reasons."""
    regular_rows, hot_rows = split_off_hot_keys(rows, key)
    marked = mark_duplicates_by_window(regular_rows, key, precedence, within)
    if hot_rows is None:
        return marked
    deduplicated, duplicates = split_duplicates(hot_rows, key, precedence, within)
    return marked.unionByName(deduplicated, allowMissingColumns=True).unionByName(
        duplicates
    )


def mark_duplicates_by_window(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Like `mark_duplicates`, for input that is known to have no hot keys."""
    existing_reasons = REJECT_REASONS if REJECT_REASONS in rows.columns else "NULL"
    is_duplicate = f"{_place(rows, [*key, *within], precedence)} > 1"
    return rows.withColumn(
        REJECT_REASONS,
        expr(
            f"if({is_duplicate}, {literal(duplicate_reason(key))}, {existing_reasons})"
        ),
    )


def split_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
    within: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into the top-ranked row for each key and the duplicates with their reject reason.

    Designed for hot keys: partial aggregation shuffles only one row per key from each task, and an
    anti join recovers the duplicates. Row IDs distinguish identical rows and are materialized so
    that they stay stable.
    """
    rows_with_id = materialize(
        rows.withColumn("_number", monotonically_increasing_id())
    )
    deduplicated = materialize(
        deduplicate_with_counts(rows_with_id, key, precedence, within)
    )
    duplicates = rows_with_id.join(deduplicated, "_number", "left_anti").select(
        *rows.columns
    )
    return deduplicated.select(*rows.columns), duplicates.withColumn(
        REJECT_REASONS, lit(duplicate_reason(key))
    )


def _place(
    rows: DataFrame, group_cols: Sequence[str], precedence: Sequence[str]
) -> str:
    order_by = ", ".join(
        f"{quoted(name)} DESC"
        for name in _ranking_columns(rows, group_cols, precedence)
    )
    return f"row_number() OVER (PARTITION BY {join_identifiers(group_cols)} ORDER BY {order_by})"


def _ranking_columns(
    rows: DataFrame, group_cols: Sequence[str], precedence: Sequence[str]
) -> list[str]:
    columns = sorted(
        dict.fromkeys([*precedence, *rows.columns]),
        key=lambda name: name == REJECT_REASONS,
    )
    return [name for name in columns if name not in group_cols] or list(group_cols)
