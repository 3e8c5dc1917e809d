"""Joins optimized for skewed keys and for inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType, StringType

from quayside.functions.sql_text import quoted
from quayside.operators.bitmaps import is_integral_column, build_bitmap, word_and_bit
from quayside.operators.shuffles import estimate_partitions
from quayside.scratch import materialize
from quayside.session import estimated_bytes, fits_broadcast, is_small

_PREFILTER_SIZE_RATIO = 4
_MOST_BROADCAST_KEYS = 2_000_000


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a helper column name that doesn't collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join `rows`, whose join key `on` may be skewed, to a lookup `table` with few rows per key.

    `condition` is an additional SQL join predicate.

    Spark broadcasts the table if it is small enough, and otherwise splits the skewed partition of the
    join. However, it won't split partitions that the join shares with an aggregation by `on` directly
    before or after it. Wrapping the keys in greatest(key, key) leaves their values unchanged and
    forces separate shuffles for the join.
    """
    left_key = quoted(on)
    right_key = unique_column_name(rows, "_match")
    join_condition = expr(
        f"greatest({left_key}, {left_key}) = greatest({right_key}, {right_key}) AND ({condition})"
    )
    return rows.join(table.withColumnRenamed(on, right_key), join_condition, how).drop(
        right_key
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys`, joining on all columns of `keys` by name.

    A large scan is limited to the range of the keys, which lets Parquet skip old row groups when keys
    increase over time.
    """
    stored_keys = df.select(*keys.columns)
    first_field = keys.schema[0]
    supports_range_filter = isinstance(first_field.dataType, (IntegralType, StringType))
    if (
        supports_range_filter
        and first_field.dataType == stored_keys.schema[0].dataType
        and not is_small(stored_keys)
    ):
        df = df.filter(
            col(first_field.name).between(
                *keys.agg(F.min(first_field.name), F.max(first_field.name)).first()
            )
        )
    return _semi_join(df, keys).select(*df.columns)


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys`, broadcasting the keys if they fit, or else their bitmap.

    Falls back to a shuffle join with enough partitions for both sides. The key count is checked too,
    because Spark estimates broadcast size from file size, where a key may take as little as a byte.
    """
    if fits_broadcast(keys) and (
        is_small(keys) or keys.count() <= _MOST_BROADCAST_KEYS
    ):
        return df.join(keys, keys.columns, "left_semi")
    first_col, *other_cols = keys.columns
    if (
        not other_cols
        and not is_small(keys)
        and is_integral_column(keys, first_col)
        and is_integral_column(df, first_col)
    ):
        bitmap = materialize(build_bitmap(keys, first_col))
        if fits_broadcast(bitmap):
            word, bit = map(expr, word_and_bit(first_col, packed=True))
            return df.join(
                bitmap,
                (bitmap["_word"] == word) & (bitmap["_bits"].bitwiseAND(bit) != 0),
                "left_semi",
            )
    if num_partitions := estimate_partitions(df, keys):
        keys = keys.repartition(num_partitions, *keys.columns)
    return df.join(
        keys.hint("merge") if fits_broadcast(keys) else keys, keys.columns, "left_semi"
    )


def prefilter_if_large(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `filter_by_keys` if `df` is much larger than a batch's `keys`; otherwise return it unchanged."""
    stored_keys = df.select(*keys.columns)
    if is_small(stored_keys) or estimated_bytes(
        stored_keys
    ) < _PREFILTER_SIZE_RATIO * estimated_bytes(keys):
        return df
    return filter_by_keys(df, keys.distinct())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
