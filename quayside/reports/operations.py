"""Operational reports on a lakehouse, built only from its stored tables and run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, max_by, when

from quayside.lakehouse import Lakehouse
from quayside.operators.joins import union_all
from quayside.operators.rules import REJECT_REASONS
from quayside.plans.dataset import Dataset
from quayside.session import records_to_df
from quayside.sources.journal import BATCH_ID
from quayside.sources.run_log import extract_attempt_number, extract_first_batch_id


def census(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    """Return the `row_count` per `zone` and `slice`, where a slice is a curated partition or a quarantined batch."""
    partition = concat_ws(
        "/", *[col(name).cast("string") for name in dataset.partition_by]
    )
    curated = (
        lake.curated(dataset)
        .groupBy(*dataset.partition_by)
        .count()
        .select(lit("curated"), partition, "count")
    )
    quarantine = (
        lake.rejected(dataset).groupBy(BATCH_ID).count().select(lit("quarantine"), "*")
    )
    return (
        curated.union(quarantine)
        .toDF("zone", "slice", "row_count")
        .filter("row_count > 0")
    )


def count_batch_outcomes(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    """Return the `row_count` per batch and `outcome`, which is either the reject reasons or 'accepted'."""
    rejected_counts = lake.rejected(dataset).groupBy(BATCH_ID, REJECT_REASONS).count()
    runs = lake.run_log.read().filter(
        (col("dataset") == dataset.name) & (col("accepted_rows") > 0)
    )
    accepted_counts = runs.groupBy("batch_id").agg(
        lit("accepted"), max_by("accepted_rows", "recorded_ns")
    )
    return rejected_counts.union(accepted_counts).toDF(
        "batch_id", "outcome", "row_count"
    )


def get_reject_history(lake: Lakehouse) -> DataFrame:
    """Return the quarantined `row_count` by `dataset`, the file's `first_batch_id`, `attempt` and reject reasons."""
    return union_all(
        lake.rejected(dataset)
        .groupBy(BATCH_ID, REJECT_REASONS)
        .agg(lit(dataset.name).alias("dataset"), count("*").alias("row_count"))
        .withColumns(
            {
                "first_batch_id": extract_first_batch_id(BATCH_ID),
                "attempt": extract_attempt_number(BATCH_ID),
            }
        )
        for dataset in lake.datasets
    )


def get_run_summaries(lake: Lakehouse) -> DataFrame:
    """Return the latest run report for each batch, with counts of its stored `quarantined_rows` and `alerts`."""
    batch_id = col(BATCH_ID).alias("batch_id")
    quarantined = (
        get_reject_history(lake)
        .groupBy("dataset", batch_id)
        .agg(F.sum("row_count").alias("quarantined_rows"))
    )
    alerts = (
        lake.run_log.failures()
        .groupBy("batch_id", "object_key")
        .agg(count("*").alias("alerts"))
    )
    summaries = lake.run_log.latest().join(quarantined, ["dataset", "batch_id"], "left")
    return summaries.join(alerts, ["batch_id", "object_key"], "left").fillna(
        0, ["quarantined_rows", "alerts"]
    )


def get_raw_zone_states(lake: Lakehouse) -> DataFrame:
    """Return each object in the raw zone with its `state`: new, the status of a failed run, loaded, or archived.

    Failed objects await a re-drive. Archived objects are redundant copies that their owner may expire.
    """
    object_records = (
        {"first": obj.batch_id, "object_key": obj.key}
        for obj in lake.zone.raw_objects()
    )
    state = when(col("archive_key").isNotNull(), "archived").otherwise(col("status"))
    runs_by_object = lake.run_log.read().groupBy(
        extract_first_batch_id("batch_id").alias("first")
    )
    states = runs_by_object.agg(max_by(state, "recorded_ns").alias("state"))
    objects = records_to_df(
        lake.spark, object_records, "first string, object_key string"
    )
    return objects.join(states, "first", "left").select(
        "object_key", coalesce("state", lit("new")).alias("state")
    )
