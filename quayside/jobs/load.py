"""Load a single file: deduplicate, validate, check foreign keys, quarantine invalid rows and upsert the rest."""

from __future__ import annotations

import logging
import random
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.lakehouse import LoadTarget, TableVersions
from quayside.operators.rules import REJECT_REASONS, rejected
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID, accepted_rows, validate_rows
from quayside.scratch import materialize, scratch_scope
from quayside.session import run_concurrently
from quayside.sources.csv_files import CsvFormat
from quayside.sources.csv_lines import SchemaMismatchError
from quayside.sources.journal import build_lineage_columns
from quayside.sources.quarantine import Quarantine
from quayside.sources.run_log import ERROR, LoadReport
from quayside.sources.table import Table, WriteConflictError

log = logging.getLogger(__name__)

WriteTask = Callable[[], None]

RETRY_DELAYS_SECONDS = (1, 2, 4, 8)


class LoadFailed(RuntimeError):
    """Raised when a file violates a strict format, is empty, or has all its rows rejected and quarantined."""

    def __init__(self, report: LoadReport):
        super().__init__(str(report))
        self.report = report


@dataclass(frozen=True)
class LoadSlot:
    """Ordering constraints for a file that is loaded concurrently with others. The default has none.

    Attributes:
        parent_versions: The parent table versions to validate against, instead of the latest.
        wait: Blocks until the load is allowed to write.
    """

    parent_versions: TableVersions | None = None
    wait: Callable[[], object] = lambda: None


def load_file(
    spark: SparkSession,
    dataset: Dataset,
    path: str,
    *,
    batch_id: str,
    table_path: str,
    quarantine_path: str,
    parent_paths: Mapping[str, str] | None = None,
    csv: CsvFormat = CsvFormat(),
) -> LoadReport:
    """Load the CSV file at `path` into the tables at the given locations.

    Idempotent: rerunning the same batch changes neither table. Raises `LoadFailed` if nothing was loaded.
    """
    target = LoadTarget(
        dataset,
        Table(spark, table_path, dataset.partition_by),
        Quarantine(spark, quarantine_path),
        {
            name: Table(spark, parent_path)
            for name, parent_path in (parent_paths or {}).items()
        },
    )
    try:
        with scratch_scope(spark):
            report = load_batch(
                target, csv.parse(spark, path, dataset.schema), batch_id
            )
    except SchemaMismatchError as error:
        report = build_failure_report(LoadReport(batch_id, dataset.name, ERROR), error)
    if not report.loaded:
        raise LoadFailed(report)
    return report


def load_batch(
    target: LoadTarget, raw_df: DataFrame, batch_id: str, slot: LoadSlot = LoadSlot()
) -> LoadReport:
    """Load the rows of one file, checking foreign keys against the stored parent tables.

    `raw_df` is read several times, so pass the result of `CsvFormat.parse`. Validation runs once; the
    counts and all writes reuse the materialized result.
    """
    dataset = target.dataset
    with scratch_scope(raw_df.sparkSession):
        parents = target.stored_parents(raw_df, slot.parent_versions)
        unchecked_parents = [fk.parent for fk, keys in parents.items() if keys is None]
        flagged = validate_rows(raw_df.withColumn(FILE_ID, lit(0)), dataset, parents)
        validated = materialize(
            flagged.select(*dataset.columns, FILE_ID, REJECT_REASONS), dense=True
        )
        raw_count, rejected_count = validated.selectExpr(
            "count(*)", f"count({REJECT_REASONS})"
        ).first()
        report = LoadReport.from_counts(
            batch_id, dataset.name, raw_count, rejected_count, unchecked_parents
        )
        slot.wait()
        lineage = build_lineage_columns(lit(batch_id))
        accepted = accepted_rows(validated, dataset)
        writes = []
        if report.accepted_rows:
            writes.append(
                partial(
                    target.table.upsert,
                    accepted.drop(FILE_ID),
                    dataset.key,
                    batch_id,
                    unique=True,
                )
            )
            writes.append(partial(target.journal.append, accepted.withColumns(lineage)))
        if report.rejected_rows:
            writes.append(
                partial(
                    target.quarantine.append,
                    dataset,
                    rejected(validated).withColumns(lineage),
                    batch_id,
                )
            )
        write_all(raw_df.sparkSession, writes)
    log.info("%s", report)
    return report


def build_failure_report(report: LoadReport, error: Exception) -> LoadReport:
    """Return a copy of `report` with the status and details of the error that failed the load."""
    if isinstance(error, SchemaMismatchError):
        mismatch_details = {
            "bad_lines": error.bad_lines,
            "first_bad_line": error.first_bad_line,
        }
        return replace(
            report, status=error.status, error=str(error), **mismatch_details
        )
    log.error("batch %s broke off", report.batch_id, exc_info=error)
    lines = str(error).strip().splitlines() or [""]
    # A Python worker's error message is a traceback, with the cause on the last line.
    cause = (
        lines[-1]
        if isinstance(error, PythonException)
        else f"{type(error).__name__}: {lines[0]}"
    )
    return replace(report, status=ERROR, error=cause)


def write_all(spark: SparkSession, writes: Sequence[WriteTask]) -> None:
    """Run writes to different tables concurrently. Each is idempotent, so their order doesn't matter."""
    run_concurrently(spark, retry_refused, writes)


def retry_refused(write: WriteTask) -> None:
    """Run a write, retrying on conflict against the latest table version with jittered exponential backoff."""
    for max_delay in RETRY_DELAYS_SECONDS:
        try:
            return write()
        except WriteConflictError as conflict:
            log.warning("%s; trying again", conflict)
            time.sleep(random.uniform(0, max_delay))
    return write()
