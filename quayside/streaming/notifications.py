"""Trigger loads from object store notifications, once per object even with duplicate deliveries."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.object_keys import RAW_ZONE
from quayside.jobs.backlog import FILES_PER_PASS
from quayside.jobs.ingest import Alert, finalize_loads, ingest_together, log_failure
from quayside.lakehouse import Lakehouse
from quayside.operators.dedupe import deduplicate
from quayside.operators.joins import lookup_join, prefilter_if_large
from quayside.reports.arrivals import CREATED
from quayside.scratch import materialize, scratch_scope
from quayside.session import records_to_df
from quayside.sources.run_log import LOADED, MISSING_OBJECT, LoadReport
from quayside.sources.table import Table
from quayside.streaming.triggers import start_stream

ALREADY_HANDLED = "already_handled"

_NOTIFICATION_LOG_SCHEMA = "event_id string, delivery_id bigint, object_key string, batch_id string, skipped string"
_VERSION_SCHEMA = (
    "object_key string, file_id string, arrived_at timestamp_ntz, version_key string"
)


def stream_notified_files(
    lake: Lakehouse,
    events_df: DataFrame,
    bucket: str,
    interval: str | None = None,
    alert: Alert = log_failure,
    versions: DataFrame | None = None,
) -> StreamingQuery:
    """Run the full ingestion pipeline for each object-created event, in delivery order.

    Events are deduplicated to their first delivery, by `delivery_id` if present and otherwise by event time.
    Later events for the same object are skipped, and events for missing objects raise an alert.

    For a versioned store, pass `versions` with `file_id`, `object_key`, `arrived_at` and the `version_key`
    used to read each version. Each event then resolves to the latest version as of its event time. Otherwise,
    it resolves to the file currently at its key in the raw zone, and keys outside that zone are ignored.
    """
    created_df = events_df.filter(
        (col("bucket_name") == bucket) & (col("event_type") == CREATED)
    )
    if "delivery_id" not in events_df.columns:
        created_df = created_df.selectExpr(
            "*",
            "timestampdiff(MICROSECOND, timestamp_ntz'1970', event_time) AS delivery_id",
        )
    if versions is None:
        created_df = created_df.filter(
            col("object_key").startswith(f"{RAW_ZONE}/")
            & ~col("object_key").endswith("/")
        )

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        # Persist the resolved events before processing them so a retried micro-batch makes the same decisions.
        log_table = _get_notification_log(lake)
        if not (snapshot := log_table.snapshot()) or snapshot.load_id != load_id:
            with scratch_scope(lake.spark):
                resolved_df = _decide(
                    lake,
                    materialize(batch_df),
                    log_table.read(_NOTIFICATION_LOG_SCHEMA),
                    versions,
                )
                log_table.replace_partitions(
                    resolved_df.withColumn("load_id", lit(load_id)),
                    load_id,
                    shuffle=False,
                )
        _process_notifications(
            lake,
            log_table.read(_NOTIFICATION_LOG_SCHEMA, partitions=[(load_id,)]),
            alert,
        )

    return start_stream(lake, "notified_files", created_df, ingest_batch, interval)


def get_notification_outcomes(lake: Lakehouse) -> DataFrame:
    """Return each event with its object's `batch_id`, its `status` and its run details."""
    runs_df = (
        lake.run_log.latest().withColumnRenamed("batch_id", "run").drop("object_key")
    )
    joined_df = (
        _get_notification_log(lake)
        .read(_NOTIFICATION_LOG_SCHEMA)
        .join(runs_df, expr("batch_id = run AND skipped IS NULL"), "left")
    )
    status = coalesce("skipped", "status")
    table_rows = when(col("status") == LOADED, col("table_rows"))
    count_cols = [
        "raw_rows",
        "rejected_rows",
        "accepted_rows",
        table_rows.alias("table_rows"),
    ]
    return joined_df.select(
        "event_id",
        "batch_id",
        status.alias("status"),
        "dataset",
        *count_cols,
        "archive_key",
    )


def _get_notification_log(lake: Lakehouse) -> Table:
    return lake.derived("notices", partition_by=["load_id"])


def _decide(
    lake: Lakehouse,
    batch_df: DataFrame,
    history_df: DataFrame,
    versions: DataFrame | None,
) -> DataFrame:
    """Resolve each new event to its object's `batch_id` and key, with any skip reason in `skipped`."""
    first_deliveries_df = batch_df.groupBy("event_id").agg(
        F.min(struct("delivery_id", "event_time", "object_key")).alias("first")
    )
    seen_df = prefilter_if_large(history_df, batch_df.select("event_id"))
    new_events_df = first_deliveries_df.select("event_id", "first.*").join(
        seen_df, "event_id", "left_anti"
    )
    versions = (
        _find_existing_objects(lake, new_events_df) if versions is None else versions
    )
    lookup_df = versions.select("object_key", "file_id", "arrived_at", "version_key")
    candidates_df = lookup_join(
        new_events_df,
        lookup_df,
        "object_key",
        "left",
        "arrived_at <= event_time OR arrived_at IS NULL",
    )
    resolved_df = materialize(
        deduplicate(candidates_df, ["event_id"], ["file_id"]).selectExpr(
            "event_id",
            "delivery_id",
            "coalesce(version_key, object_key) AS object_key",
            "string(file_id) AS batch_id",
        )
    )
    sort_key = struct(col("is_new"), "delivery_id", "event_id")
    current_df = resolved_df.withColumn("is_new", lit(True))
    previous_df = prefilter_if_large(history_df, resolved_df.select("batch_id")).select(
        *resolved_df.columns, lit(False).alias("is_new")
    )
    first_per_object_df = (
        current_df.unionByName(previous_df)
        .groupBy("batch_id")
        .agg(F.min(sort_key).alias("winner"))
    )
    skip_reason = when(isnull("batch_id"), MISSING_OBJECT).when(
        sort_key != col("winner"), ALREADY_HANDLED
    )
    return lookup_join(current_df, first_per_object_df, "batch_id", "left").select(
        *resolved_df.columns, skip_reason.alias("skipped")
    )


def _find_existing_objects(lake: Lakehouse, events_df: DataFrame) -> DataFrame:
    """Return the objects that exist, with one object store lookup per distinct key in the micro-batch."""
    objects = filter(
        None,
        (
            lake.zone.find(key)
            for (key,) in events_df.select("object_key").distinct().toLocalIterator()
        ),
    )
    records = (
        {"object_key": obj.key, "file_id": obj.batch_id, "version_key": obj.key}
        for obj in objects
    )
    return records_to_df(lake.spark, records, _VERSION_SCHEMA)


def _process_notifications(
    lake: Lakehouse, notifications_df: DataFrame, alert: Alert
) -> None:
    """Run loads and raise alerts in bounded chunks, skipping any already recorded in the run log."""
    pending_df = notifications_df.filter(
        ~col("skipped").eqNullSafe(ALREADY_HANDLED)
    ).orderBy("delivery_id", "event_id")
    pending_rows = pending_df.select(
        coalesce("batch_id", "event_id").alias("run"), "object_key", "skipped"
    ).toLocalIterator()
    while chunk := list(islice(pending_rows, FILES_PER_PASS)):
        logged_run_ids = {
            run_id
            for _, run_id in lake.run_log.last_attempts([row.run for row in chunk])
        }
        chunk = [row for row in chunk if row.run not in logged_run_ids]
        ingest_together(
            lake, {run_id: key for run_id, key, skipped in chunk if not skipped}, alert
        )
        missing = [
            LoadReport(run_id, None, MISSING_OBJECT, object_key=key)
            for run_id, key, skipped in chunk
            if skipped
        ]
        finalize_loads(lake, missing, alert)
