"""Order-dependent operations on groups that are too large for one task.

A window sends a whole group to one task. Here the rows are first split into range partitions of
roughly equal size, regardless of group. Windows then run within each partition, and the few groups
that cross a partition boundary carry a small summary over from one partition to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from quayside.scratch import materialize

_RANGE = "_range"


def with_predecessor(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a struct of the previous row's `order_cols`, or null for a group's first row.

    `group_col` must be non-null, and `order_cols` must uniquely identify a row within its group.
    """
    sort_key = struct(*order_cols)
    partitioned = _partition_by_range(df, [group_col, *order_cols])
    max_keys = partitioned.groupBy(group_col, _RANGE).agg(
        F.max(sort_key).alias("_summary")
    )
    previous_in_range = lag(sort_key).over(
        Window.partitionBy(group_col, _RANGE).orderBy(*order_cols)
    )
    return (
        _with_range_carryover(
            partitioned,
            max_keys,
            group_col,
            lag("_summary").over(Window.partitionBy(group_col).orderBy(_RANGE)),
        )
        .withColumn(output_col, coalesce(previous_in_range, "_handover"))
        .select(*df.columns, output_col)
    )


def exact_median(
    counts: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact `median` from a frequency table with one row per group and value.

    The median of an even number of values is the mean of the middle two. All inputs must be non-null.
    """
    partitioned = _partition_by_range(counts, [group_col, value_col])
    range_counts = partitioned.groupBy(group_col, _RANGE).agg(
        F.sum(count_col).alias("_summary")
    )
    group_window = Window.partitionBy(group_col)
    preceding_count = F.sum("_summary").over(group_window.orderBy(_RANGE)) - col(
        "_summary"
    )
    carryover = when(
        count("*").over(group_window) > 1,
        struct(
            preceding_count.alias("earlier"),
            F.sum("_summary").over(group_window).alias("total"),
        ),
    )
    range_window = Window.partitionBy(group_col, _RANGE)
    cumulative = _with_range_carryover(
        partitioned, range_counts, group_col, carryover
    ).withColumns(
        {
            "_through": coalesce("_handover.earlier", lit(0))
            + F.sum(count_col).over(range_window.orderBy(value_col)),
            "_total": coalesce("_handover.total", F.sum(count_col).over(range_window)),
        }
    )
    middle_rows = cumulative.filter(
        col("_total").between(
            2 * (col("_through") - col(count_col)), 2 * col("_through")
        )
    )
    return middle_rows.groupBy(group_col).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def _partition_by_range(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition `df` and tag each row with its partition ID.

    Spark picks the boundaries by sampling, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(_RANGE, spark_partition_id())
    )


def _with_range_carryover(
    partitioned: DataFrame, summaries: DataFrame, group_col: str, carryover: Column
) -> DataFrame:
    """Evaluate `carryover` on the range summaries and join it to the rows as `_handover`.

    Only a range's first and last group can cross a boundary, so at most two rows per range are broadcast.
    """
    carryover_df = summaries.select(
        group_col, _RANGE, carryover.alias("_handover")
    ).filter("_handover IS NOT NULL")
    return partitioned.join(broadcast(carryover_df), [group_col, _RANGE], "left")
