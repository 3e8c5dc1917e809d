"""Detection of hot keys, which have too many rows for one task.

A window is the cheapest way to compare the rows of a key, but Spark can't split a window partition.
Hot keys are therefore detected first and processed separately. Both paths give the same result, so
detection affects only performance and a sample is sufficient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from quayside.session import is_small

HOT_KEY_ROWS = 50_000

_SAMPLES_PER_HOT_KEY = 50


def split_off_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular-key rows and hot-key rows; the latter is None if there are no hot keys.

    A key is hot if it has at least `HOT_KEY_ROWS` rows and would by itself fill half a shuffle partition.
    Null is treated like any other key. Unless the input is small, this runs a job over the key columns.
    """
    key_hash = xxhash64(*key)
    hot_hashes = [] if is_small(rows) else _find_hot_values(rows, key_hash)
    if not hot_hashes:
        return rows, None
    is_hot = key_hash.isin(hot_hashes)
    return rows.filter(~is_hot), rows.filter(is_hot)


def _find_hot_values(rows: DataFrame, column: Column) -> list[int]:
    """Find the hot values of `column` by sampling.

    There can be at most two per shuffle partition, so only that many counts are collected, plus the total.
    """
    max_hot_values = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_samples = min(_SAMPLES_PER_HOT_KEY, HOT_KEY_ROWS)
    sample_counts = (
        rows.select(column.alias("value"))
        .sample(min_samples / HOT_KEY_ROWS, seed=0)
        .rollup("value")
        .count()
    )
    top_counts = dict(
        sample_counts.filter(col("count") >= min_samples)
        .orderBy(desc("count"))
        .take(max_hot_values + 1)
    )
    total = top_counts.pop(None, 0)
    return [
        value for value, count in top_counts.items() if count * max_hot_values >= total
    ]
