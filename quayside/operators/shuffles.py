"""Shuffle partition sizing that keeps task size stable as the input grows.

Spark coalesces small partitions but never creates more than `spark.sql.shuffle.partitions`, and a task
holds all rows of its partition while it sorts them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.session import estimated_bytes

ROWS_PER_TASK = 2_000_000


def estimate_partitions(*dfs: DataFrame) -> int | None:
    """Return the partition count needed for the combined inputs, or None if the session default is enough.

    Large inputs trigger a count, so they should be scans of stored data.
    """
    default_partitions = int(
        dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_capacity = default_partitions * ROWS_PER_TASK
    if sum(map(estimated_bytes, dfs)) <= row_capacity:
        return None
    row_count = sum(df.count() for df in dfs)
    return (
        default_partitions * math.ceil(row_count / row_capacity)
        if row_count > row_capacity
        else None
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], partitions: int | None
) -> DataFrame:
    """Hash-partition `rows` by `key`, using the partition count from `estimate_partitions` if there is one."""
    return rows.repartition(partitions, *key) if partitions else rows.repartition(*key)
