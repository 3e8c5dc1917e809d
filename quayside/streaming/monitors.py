"""Stateful streaming counts. Each micro-batch upserts the changed counts into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.lakehouse import Lakehouse
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID
from quayside.reports.arrivals import hourly_arrivals
from quayside.reports.rejects import count_rule_failures
from quayside.scratch import materialize, scratch_scope
from quayside.streaming.triggers import start_stream, state_partitions


def stream_rule_failures(
    lake: Lakehouse,
    dataset: Dataset,
    raw_df: DataFrame,
    interval: str | None = None,
    partitions: int = 4,
) -> StreamingQuery:
    """Count rule failures in a stream of raw rows, regardless of row order or micro-batch boundaries.

    Rows are aggregated map-side and the state holds one row per file, so only a few `partitions` are needed.
    """
    counts_df = count_rule_failures(raw_df, dataset)
    with state_partitions(raw_df.sparkSession, partitions):
        return _start_counts_stream(
            lake,
            f"{dataset.name}_rule_failures",
            counts_df,
            [FILE_ID, "rule"],
            interval,
        )


def read_rule_failure_counts(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    """Read the latest counts written by `stream_rule_failures`."""
    return lake.derived(f"{dataset.name}_rule_failures").read(
        if_missing="file_id bigint, rule string, checked_rows bigint, failed_rows bigint, failure_rate double"
    )


def stream_arrivals(
    lake: Lakehouse,
    events_df: DataFrame,
    bucket: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Count landed files and bytes per dataset and hour from a stream of notifications.

    Notifications can be duplicated or arbitrarily late, so there is no watermark and the state retains
    every event ID. The RocksDB state store configured by `build_session` keeps this state on disk.
    `partitions` sets the number of state partitions and defaults to the session's shuffle partition count.
    """
    counts_df = hourly_arrivals(events_df, bucket, lake.datasets)
    with state_partitions(events_df.sparkSession, partitions):
        return _start_counts_stream(
            lake, "hourly_arrivals", counts_df, ["dataset", "hour_start"], interval
        )


def read_arrival_counts(lake: Lakehouse) -> DataFrame:
    """Read the latest counts written by `stream_arrivals`."""
    return lake.derived("hourly_arrivals").read(
        if_missing="dataset string, hour_start timestamp_ntz, files bigint, total_bytes bigint"
    )


def _start_counts_stream(
    lake: Lakehouse,
    name: str,
    counts_df: DataFrame,
    key: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        with scratch_scope(lake.spark):
            lake.derived(name).upsert(materialize(batch_df), key, load_id, unique=True)

    return start_stream(
        lake, name, counts_df, upsert_batch, interval, output_mode="update"
    )
