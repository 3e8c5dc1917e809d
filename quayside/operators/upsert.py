"""Upserts as plain DataFrame operations. Keys match by equality, so a key containing a null never matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, struct

from quayside.functions.sql_text import quoted
from quayside.operators.joins import unique_column_name
from quayside.operators.shuffles import estimate_partitions

PREVIOUS = "previous"


def has_complete_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true where every key column is non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    delete_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert `source` into `target`, inserting new keys and replacing all columns of existing ones.

    `delete_keys` holds the keys to remove from `target` first: those of `source`, plus any deletions.
    """
    delete_keys = source.select(*key) if delete_keys is None else delete_keys
    return (
        target.join(delete_keys, list(key), "left_anti")
        .unionByName(source)
        .select(*target.columns)
    )


def upsert_sorted(
    target: DataFrame, source: DataFrame, delete_keys: DataFrame
) -> DataFrame:
    """Like `upsert`, but sort the result by the columns of `delete_keys`, using a single shuffle overall.

    `delete_keys` holds the sort columns of the `target` rows to remove, compared null-safely. Each acts
    as a tombstone that sorts next to its target row, which avoids a join.
    """
    tag_col = unique_column_name(target, "_role")
    sort_cols = delete_keys.columns
    tagged = target.withColumn(tag_col, lit(1)).unionByName(
        source.withColumn(tag_col, lit(0))
    )
    tagged = tagged.unionByName(
        delete_keys.withColumn(tag_col, lit(2)), allowMissingColumns=True
    )
    num_partitions = estimate_partitions(target, source)
    partitioned = (
        tagged.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else tagged.repartitionByRange(*sort_cols)
    )
    is_source = col(tag_col) == 0
    is_deleted = F.max(tag_col).over(Window.partitionBy(*sort_cols)) == 2
    return (
        partitioned.withColumn(tag_col, is_source | ~is_deleted)
        .filter(col(tag_col))
        .select(*target.columns)
    )


def get_latest_versions(
    versions: DataFrame, key: Sequence[str], file: str
) -> DataFrame:
    """Return each key's row from the latest file containing it, as if the files were upserted in order.

    Keys must be non-null and unique per file, so that every `max_by` picks the same row. Unlike a
    ranking window, `max_by` runs as a hash aggregation and costs nothing for pruned columns.
    """
    value_cols = [quoted(name) for name in versions.columns if name not in key]
    latest_values = [
        expr(f"max_by({name}, {quoted(file)}) AS {name}") for name in value_cols
    ]
    return versions.groupBy(*key).agg(*latest_values).select(*versions.columns)


def with_previous(versions: DataFrame, key: Sequence[str], file: str) -> DataFrame:
    """Add `previous`, a struct of the values from the key's previous version, or null for an insert.

    A key occurs at most once per file, so no window partition has more rows than there are files.
    """
    values = struct(*[name for name in versions.columns if name not in (*key, file)])
    return versions.withColumn(
        PREVIOUS, lag(values).over(Window.partitionBy(*key).orderBy(file))
    )


def is_unchanged(changes: DataFrame) -> Column:
    """Return a predicate that is true for rows from `with_previous` that equal their previous version.

    The comparison is null-safe, and NaN equals NaN.
    """
    return struct(*changes.schema[PREVIOUS].dataType.names).eqNullSafe(col(PREVIOUS))
