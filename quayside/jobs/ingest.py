"""End-to-end ingestion of landed files: route, load, refresh the catalog, verify the table is queryable and archive."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quayside.jobs.backlog import (
    FILES_PER_PASS,
    count_rows_by_file,
    screened_together,
    write_validated,
    get_pre_load_snapshots,
)
from quayside.jobs.load import LoadSlot, build_failure_report, load_batch
from quayside.lakehouse import Lakehouse
from quayside.operators.joins import union_all
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID
from quayside.scratch import scratch_scope
from quayside.session import run_concurrently
from quayside.sources.journal import build_lineage_columns
from quayside.sources.landing import RawObject
from quayside.sources.run_log import (
    MISSING_OBJECT,
    NO_ROWS,
    UNKNOWN_DATASET,
    LoadReport,
)

log = logging.getLogger(__name__)

Alert = Callable[[LoadReport], None]


def log_failure(report: LoadReport) -> None:
    """Log an error with the batch id, object key and cause. This is the default alert handler."""
    log.error("%s", report)


def ingest_file(
    lake: Lakehouse,
    key: str,
    batch_id: str,
    alert: Alert = log_failure,
    slot: LoadSlot = LoadSlot(),
) -> LoadReport:
    """Load the raw zone object at `key` into its dataset's tables, then archive it.

    A failed file stays in the raw zone for a redrive. Failures are reported to `alert` instead of
    being raised, so they never block subsequent files.
    """
    with scratch_scope(lake.spark):
        report, raw_df = _parse(lake, key, batch_id)
        try:
            if raw_df is not None:
                report = _with_file_identity(
                    report,
                    load_batch(lake.target(lake.route(key)), raw_df, batch_id, slot),
                )
        except Exception as error:
            report = build_failure_report(report, error)
    if report.loaded:
        report = replace(report, table_rows=_publish_and_count(lake, lake.route(key)))
    return finalize_loads(lake, [report], alert)[0]


def ingest_together(
    lake: Lakehouse, keys: Mapping[str, str], alert: Alert = log_failure
) -> list[LoadReport]:
    """Ingest objects in bulk, with the same result as ingesting them sequentially.

    `keys` maps batch ids to object keys, in arrival order. Each file is parsed separately, so an unreadable
    file doesn't fail the others. The rest are validated together, and each table is written, registered and
    counted once per pass. An interrupted pass is not recorded, and retrying it never loses or duplicates rows.
    """
    files, reports = list(keys.items()), []
    for start in range(0, len(files), FILES_PER_PASS):
        with scratch_scope(lake.spark):
            chunk = files[start : start + FILES_PER_PASS]
            pass_reports = _load_parsed(
                lake,
                run_concurrently(
                    lake.spark, lambda file: _parse(lake, file[1], file[0]), chunk
                ),
            )
        reports += finalize_loads(lake, pass_reports, alert)
    return reports


def finalize_loads(
    lake: Lakehouse, reports: Sequence[LoadReport], alert: Alert
) -> list[LoadReport]:
    """Record the reports in the run log, archive loaded files, and alert on load or archive failures.

    The run log is written first so that, after an interruption, a loaded file is only archived
    and never reloaded over newer data.
    """
    lake.run_log.record(reports)
    archived = iter(
        archive_loaded(lake, [report for report in reports if report.loaded])
    )
    reports = [next(archived) if report.loaded else report for report in reports]
    for report in reports:
        try:
            if not report.archive_key:
                alert(report)
        except Exception:
            log.exception("could not send the alert for %s", report)
    return reports


def archive_loaded(lake: Lakehouse, reports: Sequence[LoadReport]) -> list[LoadReport]:
    """Archive loaded files in order and record their archive keys. The next sweep retries any failures."""

    def archive(report: LoadReport) -> LoadReport:
        raw_object = RawObject(report.landed_ms, report.object_key)
        try:
            return replace(
                report,
                archive_key=lake.zone.archive(raw_object, report.dataset),
                error=None,
            )
        except Exception as error:
            return replace(build_failure_report(report, error), status=report.status)

    archived = list(map(archive, reports))
    lake.run_log.record(archived)
    return archived


def _parse(
    lake: Lakehouse, key: str, batch_id: str
) -> tuple[LoadReport, DataFrame | None]:
    """Parse an object and return an initial report with its rows, or with None if they can't be read.

    The report is final unless some of the rows go on to be validated.
    """
    dataset = lake.route(key)
    if dataset is None:
        return LoadReport(batch_id, None, UNKNOWN_DATASET, object_key=key), None
    report = LoadReport(batch_id, dataset.name, NO_ROWS, object_key=key)
    try:
        if raw_object := lake.zone.find(key):
            report = replace(report, landed_ms=raw_object.modified_ms)
            return report, lake.csv.parse(
                lake.spark, lake.zone.readable_path(key), dataset.schema
            )
    except Exception as error:
        return build_failure_report(report, error), None
    is_folder_marker = key.endswith("/")
    return report if is_folder_marker else replace(report, status=MISSING_OBJECT), None


def _load_parsed(
    lake: Lakehouse, files: Sequence[tuple[LoadReport, DataFrame | None]]
) -> list[LoadReport]:
    """Load parsed files in a single pass and return a report for each.

    A table's row count after each file is its final count minus the rows inserted by later files.
    """
    reports, raw = [report for report, _ in files], {}
    for file_id, (report, df) in enumerate(files):
        if df is not None:
            raw.setdefault(lake.route(report.object_key), []).append(
                df.selectExpr("*", f"{file_id}L AS {FILE_ID}")
            )
    if not raw:
        return reports
    load_id = f"from-{reports[0].batch_id}"
    batch_ids = lit([report.batch_id for report in reports])
    with screened_together(
        lake, {dataset: union_all(dfs) for dataset, dfs in raw.items()}, load_id
    ) as validated:
        counts = count_rows_by_file(
            validated, get_pre_load_snapshots(lake, load_id)
        ).collect()
        lineage = build_lineage_columns(batch_ids[col(FILE_ID).cast("int")])
        outcomes = {
            int(r.batch_id): r
            for r in write_validated(lake, validated, counts, load_id, lineage)
        }
    table_rows = dict(
        run_concurrently(
            lake.spark, lambda ds: (ds.name, _publish_and_count(lake, ds)), raw
        )
    )
    for name, file_id, _, _, inserted_rows in sorted(counts, reverse=True):
        reports[file_id] = replace(
            _with_file_identity(reports[file_id], outcomes[file_id]),
            table_rows=table_rows[name],
        )
        table_rows[name] = table_rows[name] and table_rows[name] - inserted_rows
    return reports


def _with_file_identity(file: LoadReport, outcome: LoadReport) -> LoadReport:
    """Return `outcome` with the batch id, object key and landing time of the source `file`."""
    return replace(
        outcome,
        batch_id=file.batch_id,
        object_key=file.object_key,
        landed_ms=file.landed_ms,
    )


def _publish_and_count(lake: Lakehouse, dataset: Dataset) -> int | None:
    """Refresh the dataset's catalog entry and return its row count, or None on failure.

    The rows are already written, so a catalog error must not prevent the file from being archived.
    """
    try:
        lake.refresh_catalog(dataset)
        return lake.catalog.row_count(dataset.name).first().row_count
    except Exception:
        log.exception(
            "%s is loaded but can't be queried through the catalog", dataset.name
        )
        return None
