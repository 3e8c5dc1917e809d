"""Split documents into contiguous, evenly sized shards using global prefix sums of their byte sizes.

Rows are range-partitioned and sorted, and running sums are computed within each partition. The totals, one row
per partition, then give each partition its global offset. This avoids a window over the corpus or even a shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayside.llm.tasks import ship_library
from quayside.operators.joins import unique_column_name
from quayside.scratch import materialize
from quayside.session import records_to_df


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `docs` without the text column, adding `size`, a zero-based `shard` and a zero-based `slot` within it.

    `size` is the text's UTF-8 byte length plus one for a separator, so null or empty text has size 1. Rows are
    ordered by id, nulls first, and assigned to the shard containing their middle byte. A shard therefore deviates
    from the target size by at most one document, and can only be empty next to a document larger than that target.
    Rows with the same id are ordered by a hash of their text, and each duplicate row gets its own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = docs.drop("shard", "slot")
    tie_col, sums_col, offset_col, start_col = (
        unique_column_name(df, name) for name in ("_tie", "_local", "_offset", "_first")
    )
    size = coalesce(octet_length(text_column), lit(0)).cast("long") + 1
    tie_breaker = struct(xxhash64(text_column), monotonically_increasing_id())
    sized_df = materialize(
        df.withColumns({"size": size, tie_col: tie_breaker}).drop(text_column)
    )
    sorted_df = (
        sized_df.repartitionByRange(id_column, tie_col)
        .sortWithinPartitions(id_column, tie_col)
        .drop(tie_col)
    )
    sums_df = materialize(_with_running_sums(sorted_df, sums_col))
    offsets_df, total_bytes = _range_offsets(
        sums_df.select(f"{sums_col}.range", "size")
    )

    doubled_midpoint = (
        f"cast(2 * ({offset_col}.bytes + {sums_col}.bytes) + size AS decimal(26, 0))"
    )
    row_index = col(f"{offset_col}.rows") + col(f"{sums_col}.rows")
    assigned_df = sums_df.join(
        broadcast(offsets_df.select(struct("*").alias(offset_col))),
        col(f"{sums_col}.range") == col(f"{offset_col}.range"),
    ).withColumn(
        "shard",
        expr(f"{doubled_midpoint} * {num_shards} div {2 * max(total_bytes, 1)}").cast(
            "int"
        ),
    )
    starts_df = (
        assigned_df.groupBy("shard")
        .agg(F.min(row_index).alias("number"))
        .select(struct("*").alias(start_col))
    )
    joined_df = assigned_df.join(
        broadcast(starts_df), col("shard") == col(f"{start_col}.shard")
    )
    return joined_df.withColumn("slot", row_index - col(f"{start_col}.number")).drop(
        sums_col, offset_col, start_col
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the documents, sorted by id, as Parquet partitions `<path>/shard=<n>`. `path` must not already exist.

    The text is shuffled once, and large shards are written by multiple tasks. Rows with the same id stay together.
    """
    assigned_df = assign_shards(
        docs.select(id_column, text_column),
        num_shards,
        id_column=id_column,
        text_column=text_column,
    )
    boundaries = sorted(
        assigned_df.groupBy("shard")
        .agg(F.min(id_column).alias("id"))
        .dropna()
        .collect()
    ) or [(0, None)]
    sharded_df = docs.repartitionByRange(id_column).withColumn(
        "shard", _find_shard(col(id_column), boundaries)
    )
    sharded_df.sortWithinPartitions("shard", id_column).write.partitionBy(
        "shard"
    ).parquet(path)


def _with_running_sums(df: DataFrame, sums_col: str) -> DataFrame:
    """Add a struct column with the partition id (`range`) and the preceding `bytes` and `rows` in that partition."""

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_offset = row_offset = 0
        for batch in batches:
            sizes = batch["row"].field("size").to_numpy()
            sums = {
                "range": np.full(len(sizes), TaskContext.get().partitionId()),
                "bytes": byte_offset + np.cumsum(sizes) - sizes,
                "rows": row_offset + np.arange(len(sizes)),
            }
            yield batch.append_column(sums_col, pa.record_batch(sums).to_struct_array())
            byte_offset = byte_offset + sizes.sum()
            row_offset = row_offset + len(sizes)

    ship_library(df.sparkSession)
    schema = (
        StructType()
        .add("row", df.schema)
        .add(sums_col, StructType.fromDDL("range long, bytes long, rows long"))
    )
    return (
        df.select(struct("*").alias("row"))
        .mapInArrow(add_prefix_sums, schema)
        .select("row.*", sums_col)
    )


def _range_offsets(sizes_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the `bytes` and `rows` offsets of each `range` (one per shuffle partition), and the total byte count."""
    offsets, byte_offset, row_offset = [], 0, 0
    for partition_id, size, count in sorted(
        sizes_df.groupBy("range").agg(F.sum("size"), F.count("*")).collect()
    ):
        offsets.append(
            {"range": partition_id, "bytes": byte_offset, "rows": row_offset}
        )
        byte_offset = byte_offset + size
        row_offset = row_offset + count
    return (
        records_to_df(
            sizes_df.sparkSession, offsets, "range long, bytes long, rows long"
        ),
        byte_offset,
    )


def _find_shard(doc_id: Column, boundaries: Sequence[tuple[int, object]]) -> Column:
    """Build an expression that finds the shard for `doc_id` by binary search over the shards' minimum ids."""
    if len(boundaries) == 1:
        return lit(boundaries[0][0])
    lower = boundaries[: len(boundaries) // 2]
    upper = boundaries[len(boundaries) // 2 :]
    return when(doc_id >= upper[0][1], _find_shard(doc_id, upper)).otherwise(
        _find_shard(doc_id, lower)
    )
