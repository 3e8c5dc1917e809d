"""Compact the small files left by frequent small loads, without changing the table's data."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, pmod

from quayside.jobs.load import retry_refused
from quayside.scratch import materialize, scratch_scope
from quayside.session import records_to_df
from quayside.sources.table import Partition, Snapshot, Table, partition_values_sql

TARGET_FILE_BYTES = 128 * 2**20
PARTITIONS_PER_PASS = 10_000


def get_partition_file_stats(snapshot: Snapshot) -> DataFrame:
    """Return the count of active, non-empty `files` and their total `bytes` per `partition` (an array of values)."""
    partition = expr(partition_values_sql(snapshot.partition_by)).alias("partition")
    files = (
        snapshot.read()
        .select(*snapshot.partition_by, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(partition).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions that have more files than their size requires, and return the number rewritten.

    Concurrent reads and loads are safe. If a load commits first, the compaction pass is retried.
    """
    snapshot = table.snapshot()
    file_counts = {}
    num_compacted = 0
    if snapshot is None or snapshot.is_empty():
        return 0
    with scratch_scope(table.spark):
        stats = get_partition_file_stats(snapshot).withColumn(
            "needed", ceil(col("bytes") / target_bytes)
        )
        plan = materialize(stats.filter("files > needed").select("partition", "needed"))
        total = plan.count()
        for num_compacted, (partition, num_files) in enumerate(
            plan.toLocalIterator(), 1
        ):
            file_counts[tuple(partition)] = num_files
            if len(file_counts) == PARTITIONS_PER_PASS or num_compacted == total:
                retry_refused(
                    partial(
                        table.rearrange,
                        file_counts,
                        partial(
                            _repartition_by_output_file,
                            snapshot.partition_by,
                            file_counts,
                        ),
                    )
                )
                file_counts = {}
    return num_compacted


def _repartition_by_output_file(
    partition_by: tuple[str, ...], file_counts: dict[Partition, int], rows: DataFrame
) -> DataFrame:
    """Repartition to one task per output file. The broadcast lookup table has at most `PARTITIONS_PER_PASS` rows."""
    offsets = accumulate(file_counts.values(), initial=0)
    records = [
        {"_partition": p, "_files": file_counts[p], "_first": offset}
        for p, offset in zip(file_counts, offsets)
    ]
    lookup_df = records_to_df(
        rows.sparkSession, records, "_partition array<string>, _files int, _first int"
    )
    task_id = col("_first") + pmod(F.hash(*rows.columns), col("_files"))
    joined_df = rows.join(
        broadcast(lookup_df),
        expr(partition_values_sql(partition_by)) == col("_partition"),
    )
    return joined_df.repartitionById(sum(file_counts.values()), task_id).select(
        *rows.columns
    )
