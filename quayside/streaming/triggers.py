"""Shared helpers for configuring and starting streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.lakehouse import Lakehouse
from quayside.scratch import create_scratch_dir

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_state_partitions_lock = threading.Lock()


def start_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its load ID, checkpointing under `name`.

    With an `interval` such as "1 minute", the query runs indefinitely; otherwise it stops after processing
    all available data. An interrupted micro-batch is retried with the same rows and load ID, so the
    handler only needs to be idempotent. The load ID includes the checkpoint's query ID, so a query
    started from a new checkpoint is not mistaken for a retry.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, f"{name}-{query_id}-{epoch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{lake.root}/progress/{name}"
    )
    return _apply_trigger(writer, interval).foreachBatch(process_batch).start()


def start_polling(
    lake: Lakehouse, poll: Callable[[], None], interval: str | None = None
) -> StreamingQuery:
    """Call `poll` on every trigger, or once if no `interval` is given. It must persist its own progress."""
    ticks_df = (
        lake.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = ticks_df.writeStream.option(
        "checkpointLocation", create_scratch_dir(lake.spark)
    )
    return (
        _apply_trigger(writer, interval)
        .foreachBatch(lambda _batch_df, _epoch_id: poll())
        .start()
    )


def _apply_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


@contextmanager
def state_partitions(spark: SparkSession, num_partitions: int | None) -> Iterator[None]:
    """Set the state partition count for a query started in this context. None uses the shuffle partition count.

    Spark never coalesces state partitions, checkpoints each on every trigger, and keeps their count across restarts.
    """
    with _state_partitions_lock:
        original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions or original_value)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)
