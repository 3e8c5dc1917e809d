"""Load landed CSV files into a lakehouse, and query it."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.compaction import TARGET_FILE_BYTES, compact
from quayside.jobs.ingest import ingest_file
from quayside.jobs.load import LoadFailed, load_file
from quayside.jobs.rebuild import backfill
from quayside.jobs.redrive import redrive_orphans
from quayside.jobs.rollback import rollback_batch
from quayside.jobs.sweep import next_batch_id, sweep_raw_zone
from quayside.jobs.uploads import redrive_uploads, upload_log
from quayside.lakehouse import Lakehouse
from quayside.models.demand import daily_demand, forecast_demand
from quayside.models.recommendations import recommend
from quayside.models.reorders import predict_reorders
from quayside.models.segments import segment_users
from quayside.plans.history import RawHistory
from quayside.plans.shop import (
    LANDING_BUCKET,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_DATASETS,
)
from quayside.queries import get_all_queries
from quayside.reports import audits, buyers, operations, products, sales
from quayside.session import build_session, records_to_df
from quayside.sources.csv_files import CsvFormat
from quayside.sources.inputs import EVENT_SCHEMA, UPLOAD_SCHEMA
from quayside.sources.run_log import LoadReport
from quayside.streaming.loads import stream_files, stream_uploads
from quayside.streaming.notifications import stream_notified_files

DATASETS = {dataset.name: dataset for dataset in SHOP_DATASETS}

# Maps each report name to its function and the curated tables it takes as input.
REPORTS = {
    "revenue_trend": (sales.revenue_with_trend, [ORDERS]),
    "amount_quantiles": (sales.amount_quantiles, [ORDERS]),
    "department_demand": (sales.demand_cube, [ORDER_ITEMS, ORDERS, PRODUCTS]),
    "basket_sizes": (sales.orders_by_size, [ORDERS, ORDER_ITEMS]),
    "user_summary": (buyers.user_summary, [ORDERS]),
    "user_segments": (
        lambda orders: segment_users(buyers.user_summary(orders)),
        [ORDERS],
    ),
    "cohort_retention": (buyers.cohort_retention, [ORDERS]),
    "active_buyers": (buyers.active_buyers, [ORDERS]),
    "best_sellers": (products.best_sellers, [ORDER_ITEMS, PRODUCTS]),
    "reorder_rates": (products.reorder_rates, [ORDER_ITEMS, PRODUCTS]),
    "bought_together": (products.bought_together, [ORDER_ITEMS]),
    "bundle_candidates": (products.bundle_candidates, [ORDER_ITEMS]),
    "product_families": (products.product_families, [ORDER_ITEMS]),
    "order_findings": (audits.order_findings, [ORDERS, ORDER_ITEMS]),
    "order_gaps": (audits.order_gaps, [ORDERS, ORDER_ITEMS]),
    "department_conflicts": (audits.department_conflicts, [PRODUCTS]),
}

# Each model takes the curated order items and products, and trains on the data before a cutoff date.
PREDICTIONS = {
    "reorders": lambda items, _, cutoff: predict_reorders(items, cutoff),
    "recommendations": lambda items, _, cutoff: recommend(items, cutoff),
    "demand": lambda items, catalog, cutoff: forecast_demand(
        daily_demand(items, catalog), cutoff
    ),
}

CommandResult = DataFrame | Sequence[LoadReport]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a file wasn't loaded or archived."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = args.run(build_session(args.master), args)
    if not isinstance(result, DataFrame):
        for report in result:
            print(report)
        return 0 if all(report.loaded and not report.error for report in result) else 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Load one CSV file into the tables at the given locations."""
    try:
        report = load_file(
            spark,
            DATASETS[args.dataset],
            args.path,
            batch_id=args.batch_id,
            table_path=args.table,
            quarantine_path=args.quarantine,
            parent_paths=dict(args.parent),
            csv=CsvFormat(args.strict, args.multiline),
        )
    except LoadFailed as error:
        report = error.report
    return [report]


def _ingest(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Route, load, register and archive one object from the raw zone."""
    lake = _build_lakehouse(spark, args)
    return [ingest_file(lake, args.key, args.batch_id or next_batch_id(lake, args.key))]


def _sweep(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Ingest all unprocessed objects in the raw zone."""
    return sweep_raw_zone(_build_lakehouse(spark, args), args.retry_failed)


def _stream(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Load, register, count and archive files as they land, for one dataset or all of them."""
    datasets = [DATASETS[args.dataset]] if args.dataset else []
    stream_files(
        _build_lakehouse(spark, args), *datasets, interval=args.interval
    ).awaitTermination()
    return []


def _listen(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Ingest objects in response to object store event notifications."""
    events = (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", args.rate)
        .parquet(args.folder)
    )
    stream_notified_files(
        _build_lakehouse(spark, args), events, args.bucket, args.interval
    ).awaitTermination()
    return []


def _uploads(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Ingest small uploads that arrive as rows of Parquet files, and count them by status."""
    lake = _build_lakehouse(spark, args)
    uploads = (
        spark.readStream.schema(UPLOAD_SCHEMA)
        .option("maxFilesPerTrigger", args.rate)
        .parquet(args.folder)
    )
    stream_uploads(lake, uploads, args.interval).awaitTermination()
    upload_log_df = upload_log(lake).read(if_missing="dataset string, status string")
    return (
        upload_log_df.groupBy("dataset", "status").count().orderBy("dataset", "status")
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Rebuild all tables from the raw history, parent tables first."""
    return backfill(_build_lakehouse(spark, args), RawHistory(spark, args.history))


def _redrive_orphans(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Upsert quarantined order items whose orders and products have since arrived."""
    return (
        redrive_orphans(_build_lakehouse(spark, args), ORDER_ITEMS)
        .groupBy("outcome")
        .count()
        .orderBy("outcome")
    )


def _redrive_uploads(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Reprocess uploads whose rows were all rejected."""
    uploads = spark.read.schema(UPLOAD_SCHEMA).parquet(args.folder)
    return redrive_uploads(_build_lakehouse(spark, args), uploads, args.batch_id)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Roll back one loaded batch, preserving changes from later batches."""
    actions = rollback_batch(
        _build_lakehouse(spark, args), DATASETS[args.dataset], args.batch
    )
    return actions.groupBy("action").count().orderBy("action")


def _compact(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Compact small data files in the curated tables."""
    lake = _build_lakehouse(spark, args)
    results = [
        {"table": ds.name, "partitions": compact(lake.table(ds), args.file_bytes)}
        for ds in lake.datasets
    ]
    lake.refresh_catalog()
    return records_to_df(spark, results, "table string, partitions bigint")


def _list_runs(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List the load outcome of each file, newest first."""
    summaries = operations.get_run_summaries(_build_lakehouse(spark, args))
    return summaries.orderBy("recorded_ns", ascending=False).drop("recorded_ns")


def _list_raw_objects(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List the objects in the raw zone as new, failed or archived."""
    return operations.get_raw_zone_states(_build_lakehouse(spark, args)).orderBy(
        "state", "object_key"
    )


def _list_rejects(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List a dataset's quarantined rows."""
    return _build_lakehouse(spark, args).rejected(DATASETS[args.dataset])


def _count_stored_rows(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Count a dataset's stored rows per curated partition and per batch in quarantine."""
    return operations.census(
        _build_lakehouse(spark, args), DATASETS[args.dataset]
    ).orderBy("zone", "slice")


def _count_by_reject_reason(
    spark: SparkSession, args: argparse.Namespace
) -> CommandResult:
    """Count a dataset's rows by batch and reject reason."""
    counts = operations.count_batch_outcomes(
        _build_lakehouse(spark, args), DATASETS[args.dataset]
    )
    return counts.orderBy("batch_id", "outcome")


def _sql(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Run SQL against the products, orders and order_items tables."""
    lake = _build_lakehouse(spark, args)
    lake.refresh_catalog()
    return lake.catalog.sql(args.statement)


def _report(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Run a report over the curated tables."""
    report_fn, datasets = REPORTS[args.name]
    return report_fn(*map(_build_lakehouse(spark, args).curated, datasets))


def _predict(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Train on curated order items before the cutoff date, and predict from that date onward."""
    lake = _build_lakehouse(spark, args)
    return PREDICTIONS[args.name](
        lake.curated(ORDER_ITEMS), lake.curated(PRODUCTS), args.cutoff
    )


def _list_unused_folders(
    spark: SparkSession, args: argparse.Namespace
) -> CommandResult:
    """List folders referenced only by old versions of the curated tables, for use by a retention policy."""
    lake = _build_lakehouse(spark, args)
    folders = [
        folder
        for dataset in lake.datasets
        for folder in lake.table(dataset).unused_folders(args.keep)
    ]
    return records_to_df(
        spark, [{"folder": folder} for folder in folders], "folder string"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Run a predefined query over a folder of raw history."""
    return get_all_queries()[args.name](spark, args.history)


def _build_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        spark,
        args.root,
        database=args.database,
        csv=CsvFormat(args.strict, args.multiline),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; spark-submit supplies its own"
    )
    parser.set_defaults(strict=False, multiline=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    lake, csv, batch, history, trigger, source, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("--root", required=True, help="root folder of the lakehouse")
    lake.add_argument(
        "--database", default="shop", help="catalog database of the curated tables"
    )
    csv.add_argument(
        "--strict",
        action="store_true",
        help="fail a file whose header or lines don't fit the schema",
    )
    csv.add_argument(
        "--multiline", action="store_true", help="let quoted cells span lines"
    )
    batch.add_argument(
        "--batch-id",
        default=uuid.uuid4().hex,
        help="tag of the rejects; repeat it to repeat a run",
    )
    history.add_argument(
        "--history", required=True, help="folder with the raw_<dataset> tables"
    )
    trigger.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    source.add_argument("folder", help="folder in which new Parquet files appear")
    source.add_argument(
        "--rate", type=int, default=100, help="the most files to take up per trigger"
    )
    output.add_argument("--output", help="new folder for the whole result, as Parquet")
    output.add_argument(
        "--show", type=int, default=50, help="rows to print when there is no --output"
    )

    def add_command(
        name: str,
        handler: Callable[..., CommandResult],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _load, csv, batch)
    load.add_argument("dataset", choices=DATASETS)
    load.add_argument("path")
    load.add_argument("--table", required=True, help="folder of the curated table")
    load.add_argument(
        "--quarantine", required=True, help="folder of the quarantine table"
    )
    load.add_argument(
        "--parent", nargs=2, action="append", default=[], metavar=("NAME", "FOLDER")
    )
    ingest = add_command("ingest", _ingest, lake, csv)
    ingest.add_argument("key", help="such as raw/orders/today.csv")
    ingest.add_argument(
        "--batch-id",
        help="tag of the rejects; by default the one that a sweep would use",
    )
    add_command("sweep", _sweep, lake, csv).add_argument(
        "--retry-failed", action="store_true"
    )
    add_command("stream", _stream, lake, csv, trigger).add_argument(
        "dataset", nargs="?", choices=DATASETS
    )
    add_command("listen", _listen, lake, csv, trigger, source).add_argument(
        "--bucket", default=LANDING_BUCKET
    )
    add_command("uploads", _uploads, lake, trigger, source, output)
    add_command("backfill", _backfill, lake, history)
    add_command("redrive-orphans", _redrive_orphans, lake, output)
    add_command("redrive-uploads", _redrive_uploads, lake, batch, output).add_argument(
        "folder", help="of all uploads"
    )
    rollback = add_command("rollback", _rollback, lake, output)
    rollback.add_argument("dataset", choices=DATASETS)
    rollback.add_argument("batch", help="its batch id, as `runs` shows it")
    add_command("compact", _compact, lake, output).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("runs", _list_runs, lake, output)
    add_command("raw", _list_raw_objects, lake, output)
    add_command("rejects", _list_rejects, lake, output).add_argument(
        "dataset", choices=DATASETS
    )
    add_command("census", _count_stored_rows, lake, output).add_argument(
        "dataset", choices=DATASETS
    )
    add_command("outcomes", _count_by_reject_reason, lake, output).add_argument(
        "dataset", choices=DATASETS
    )
    add_command("sql", _sql, lake, output).add_argument("statement")
    add_command("report", _report, lake, output).add_argument("name", choices=REPORTS)
    predict = add_command("predict", _predict, lake, output)
    predict.add_argument("name", choices=PREDICTIONS)
    predict.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="first day to predict"
    )
    add_command("unused", _list_unused_folders, lake, output).add_argument(
        "--keep", type=int, default=2, help="versions to keep"
    )
    add_command("query", _query, history, output).add_argument(
        "name", choices=sorted(get_all_queries())
    )
    return parser
