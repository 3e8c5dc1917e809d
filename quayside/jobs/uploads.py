"""Ingest and archive millions of small CSV uploads in bulk, with no per-file processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    every,
    expr,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from quayside.functions.object_keys import build_archive_key
from quayside.jobs.backlog import (
    COUNT_COLUMNS,
    RowsByDataset,
    count_rows_by_file,
    build_quarantine_writes,
    screened_together,
    get_pre_load_snapshots,
    build_table_writes,
)
from quayside.jobs.load import retry_refused, write_all
from quayside.lakehouse import Lakehouse
from quayside.operators.upsert import get_latest_versions
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID
from quayside.scratch import materialize, scratch_scope
from quayside.session import run_concurrently, repartition_to_cores
from quayside.sources.inputs import UPLOAD_SCHEMA
from quayside.sources.journal import build_lineage_columns
from quayside.sources.run_log import LOADED, NO_ROWS, NO_VALID_ROWS, UNKNOWN_DATASET
from quayside.sources.table import Table
from quayside.sources.uploads import read_uploads, route_uploads


def upload_log(lake: Lakehouse) -> Table:
    """Return the table of upload results, partitioned by load. Uploads never `loaded` need a redrive or a resend."""
    return lake.derived("upload_log", partition_by=["load_id"])


def read_stored_uploads(lake: Lakehouse) -> DataFrame:
    """Read the stored uploads: loaded ones under their archive keys, all others under their original keys."""
    return (
        _upload_store(lake).read(if_missing=UPLOAD_SCHEMA).select(*UPLOAD_SCHEMA.names)
    )


def _upload_store(lake: Lakehouse) -> Table:
    return lake.derived("upload_store", partition_by=["arrival_month"])


def ingest_uploads(lake: Lakehouse, uploads: DataFrame, load_id: str) -> DataFrame:
    """Route, parse, validate and load `uploads` as if in `upload_id` order; return one report row per upload.

    Idempotent: rerunning a `load_id` with the same uploads produces the same tables and the same report.
    """
    with scratch_scope(lake.spark), screened_together(
        lake, _parse_uploads(lake, uploads), load_id
    ) as validated:
        counts = count_rows_by_file(validated, get_pre_load_snapshots(lake, load_id))
        lineage = build_lineage_columns()
        report = _build_upload_report(
            route_uploads(uploads, lake.datasets), counts
        ).withColumn("load_id", lit(load_id))
        writes = build_quarantine_writes(
            lake, validated, lineage, load_id
        ) + build_table_writes(lake, validated, lineage, load_id)
        write_all(lake.spark, writes)
        retry_refused(
            lambda: upload_log(lake).replace_partitions(report, shuffle=False)
        )
    return upload_log(lake).read(report.schema, partitions=[(load_id,)]).drop("load_id")


def redrive_uploads(lake: Lakehouse, uploads: DataFrame, load_id: str) -> DataFrame:
    """Re-ingest the `uploads` whose rows were all rejected, as their parents may have been loaded since.

    To preserve the earlier rejects, `load_id` must be new unless this is a rerun of the same redrive.
    """
    log_df = upload_log(lake).read(
        if_missing="upload_id bigint, status string, load_id string"
    )
    attempts = log_df.filter(col("load_id") != load_id).groupBy("upload_id")
    failed = attempts.agg(every(col("status") == NO_VALID_ROWS).alias("failed")).filter(
        "failed"
    )
    with scratch_scope(lake.spark):
        return ingest_uploads(
            lake, materialize(uploads.join(failed, "upload_id", "left_semi")), load_id
        )


def _parse_uploads(lake: Lakehouse, uploads: DataFrame) -> RowsByDataset:
    """Parse the uploads into raw rows per dataset, materialized because validation reads them more than once."""
    contents = repartition_to_cores(
        uploads.select("upload_id", "object_key", "content")
    )

    def parse(dataset: Dataset) -> DataFrame:
        return materialize(
            read_uploads(contents, dataset).withColumnRenamed("upload_id", FILE_ID)
        )

    return dict(zip(lake.datasets, run_concurrently(lake.spark, parse, lake.datasets)))


def _build_upload_report(routed: DataFrame, counts: DataFrame) -> DataFrame:
    status = (
        when(isnull("dataset"), UNKNOWN_DATASET)
        .when(col("raw_rows") == 0, NO_ROWS)
        .when(col("raw_rows") == col("rejected_rows"), NO_VALID_ROWS)
        .otherwise(LOADED)
    )
    return (
        routed.join(
            counts.select(col(FILE_ID).alias("upload_id"), *COUNT_COLUMNS),
            "upload_id",
            "left",
        )
        .fillna(0, COUNT_COLUMNS)
        .select(
            "upload_id", "object_key", "dataset", status.alias("status"), *COUNT_COLUMNS
        )
        .withColumn("updated_rows", expr("raw_rows - rejected_rows - inserted_rows"))
    )


def store_uploads(lake: Lakehouse, uploads: DataFrame, report: DataFrame) -> None:
    """Upsert ingested uploads into the upload store, archiving loaded ones and keeping the rest at their keys.

    `report` comes from `ingest_uploads`, so nothing is archived before its rows are upserted. The latest
    upload for each object key takes precedence. The archive copy is written and the raw copy deleted
    atomically, in one table version, so the upload is never missing from both locations.
    """
    is_loaded = col("status") == LOADED
    key_changes = array(
        struct(col("object_key").alias("key"), is_loaded.alias("vacated")),
        struct(
            when(is_loaded, build_archive_key("object_key", "dataset")).alias("key"),
            lit(False).alias("vacated"),
        ),
    )
    changes = report.select("upload_id", inline(key_changes)).filter("key IS NOT NULL")
    objects = (
        get_latest_versions(changes, ["key"], "upload_id")
        .join(uploads, "upload_id")
        .select(
            col("key").alias("object_key"),
            "upload_id",
            "arrived_at",
            when(~col("vacated"), col("content")).alias("content"),
            trunc(to_date("arrived_at"), "month").alias("arrival_month"),
            "vacated",
        )
    )
    retry_refused(
        lambda: _upload_store(lake).upsert(
            objects, ["object_key"], delete_flag="vacated", unique=True
        )
    )
