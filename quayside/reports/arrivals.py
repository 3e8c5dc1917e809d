"""Reports on the raw zone, built from object store event notifications.

Events are delivered at least once and in any order; duplicates are identical in all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, isnull, when

from quayside.functions.object_keys import (
    build_archive_key,
    extract_dataset,
    extract_file_name,
)
from quayside.functions.times import hour_start, seconds_between
from quayside.plans.dataset import Dataset
from quayside.sources.run_log import UNKNOWN_DATASET

# Event types as emitted by the object store.
CREATED = "Object Created"
DELETED = "Object Deleted"

LOAD = "load"
IGNORE = "ignore"


def route_events(
    events: DataFrame, bucket: str, datasets: Sequence[Dataset]
) -> DataFrame:
    """Assign an action to each distinct creation event: load, ignore (folder marker) or flag as an unknown dataset."""
    archive_key = when(
        col("action") == LOAD, build_archive_key("object_key", "dataset")
    )
    created_events = (
        _filter_bucket_events(events, bucket, CREATED)
        .select("event_id", "object_key")
        .distinct()
    )
    return _add_routing_columns(created_events, datasets).withColumn(
        "archive_key", archive_key
    )


def find_remaining_objects(
    events: DataFrame, bucket: str, datasets: Sequence[Dataset]
) -> DataFrame:
    """Return files not deleted since they were last created, and how long they have waited for a re-drive."""
    created_at = when(col("event_type") == CREATED, col("event_time"))
    deleted_at = when(col("event_type") == DELETED, col("event_time"))
    latest_event_time = events.agg(F.max("event_time")).scalar()
    return (
        _filter_data_file_events(
            _filter_bucket_events(events, bucket, CREATED, DELETED), datasets
        )
        .select("event_id", "event_time", "event_type", "object_key", "dataset")
        .distinct()
        .groupBy("object_key", "dataset")
        .agg(
            F.max(created_at).alias("created_at"),
            count(created_at).alias("times_created"),
            F.max(deleted_at).alias("gone"),
        )
        .filter("times_created > 0 AND (gone IS NULL OR created_at > gone)")
        .withColumn(
            "waiting_seconds",
            floor(seconds_between(col("created_at"), latest_event_time)).cast("long"),
        )
        .drop("gone")
    )


def hourly_arrivals(
    events: DataFrame, bucket: str, datasets: Sequence[Dataset]
) -> DataFrame:
    """Count the files and bytes landed per dataset and hour. Supports batch and streaming input."""
    return (
        _filter_data_file_events(
            _filter_bucket_events(events, bucket, CREATED), datasets
        )
        .select(
            "event_id",
            "dataset",
            hour_start("event_time").alias("hour_start"),
            "size_bytes",
        )
        .dropDuplicates(["event_id"])
        .groupBy("dataset", "hour_start")
        .agg(
            count("*").alias("files"),
            expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
        )
    )


def _filter_bucket_events(
    events: DataFrame, bucket: str, *event_types: str
) -> DataFrame:
    return events.filter(
        (col("bucket_name") == bucket) & col("event_type").isin(*event_types)
    )


def _add_routing_columns(events: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    action = (
        when(isnull("dataset"), UNKNOWN_DATASET)
        .when(col("file_name") == "", IGNORE)
        .otherwise(LOAD)
    )
    return (
        events.withColumn(
            "dataset",
            extract_dataset("object_key", [dataset.name for dataset in datasets]),
        )
        .withColumn("file_name", extract_file_name("object_key"))
        .withColumn("action", action)
    )


def _filter_data_file_events(
    events: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    return _add_routing_columns(events, datasets).filter(col("action") == LOAD)
