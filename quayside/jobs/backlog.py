"""Load many files in one pass, with the same result as loading them sequentially.

An upsert rewrites every partition in which it updates rows, so loading a backlog file by file rewrites the
same partitions repeatedly. This module validates the files together and writes each table once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quayside.jobs.load import WriteTask, write_all
from quayside.lakehouse import Lakehouse, LoadTarget
from quayside.operators.foreign_keys import ForeignKey, ParentKeys
from quayside.operators.joins import filter_by_keys, union_all
from quayside.operators.rules import REJECT_REASONS, rejected
from quayside.plans.dataset import Dataset, group_by_dependency_level
from quayside.plans.screening import (
    FILE_ID,
    FIRST_FILE,
    Parents,
    accepted_rows,
    current_rows,
    validate_rows,
)
from quayside.scratch import materialize, scratch_scope
from quayside.session import is_small, run_concurrently
from quayside.sources.journal import build_lineage_columns
from quayside.sources.run_log import NO_ROWS, LoadReport
from quayside.sources.table import Snapshot

log = logging.getLogger(__name__)

RowsByDataset = Mapping[Dataset, DataFrame]
LineageColumns = Mapping[str, Column]

COUNT_COLUMNS = ["raw_rows", "rejected_rows", "inserted_rows"]
FILES_PER_PASS = 100


@dataclass(frozen=True)
class RawFile:
    """A CSV file belonging to a dataset. `file_id` increases in arrival order and serves as its batch id."""

    dataset: Dataset
    file_id: int
    path: str


def load_pending(
    lake: Lakehouse, files: Sequence[RawFile], files_per_pass: int = FILES_PER_PASS
) -> list[LoadReport]:
    """Load the `files` that no previous run has completed, and return a report for each.

    A pass is recorded in the run log only after all its writes succeed, so the next run retries the
    files of an interrupted pass. Writes are idempotent: a retry never loses or duplicates rows.
    """
    completed = lake.run_log.last_attempts([str(file.file_id) for file in files])
    pending = [
        file
        for file in files
        if (file.dataset.name, str(file.file_id)) not in completed
    ]
    # Break ties children first: a child file must not see a parent file with the same id, even across passes.
    pending.sort(key=lambda file: (file.file_id, -lake.datasets.index(file.dataset)))
    reports = []
    for start in range(0, len(pending), files_per_pass):
        pass_reports = _load_files(lake, pending[start : start + files_per_pass])
        lake.run_log.record(pass_reports)
        reports += pass_reports
    return reports


def _load_files(lake: Lakehouse, files: Sequence[RawFile]) -> list[LoadReport]:
    def read_dataset(dataset: Dataset) -> DataFrame:
        file_dfs = (
            lake.csv.read(lake.spark, file.path, dataset.schema).selectExpr(
                "*", f"{file.file_id}L AS {FILE_ID}"
            )
            for file in files
            if file.dataset is dataset
        )
        return materialize(union_all(file_dfs), dense=True)

    datasets = list(dict.fromkeys(file.dataset for file in files))
    with scratch_scope(lake.spark):
        raw = dict(zip(datasets, run_concurrently(lake.spark, read_dataset, datasets)))
        reports = {
            (r.dataset, r.batch_id): r
            for r in load_backlog(lake, raw, f"from-{files[0].file_id}")
        }
    keys = [(file.dataset.name, str(file.file_id)) for file in files]
    return [
        reports.get((dataset, batch_id), LoadReport(batch_id, dataset, NO_ROWS))
        for dataset, batch_id in keys
    ]


def load_backlog(
    lake: Lakehouse, raw: RowsByDataset, load_id: str, rebuild: bool = False
) -> list[LoadReport]:
    """Load raw rows from multiple bulk files, identified by `file_id`, and return a report per non-empty file.

    Pass the same `load_id` when retrying an interrupted load. With `rebuild`, the accepted rows
    overwrite the curated tables instead of being upserted into them.
    """
    with screened_together(lake, raw, load_id) as validated:
        counts = count_rows_by_file(validated).collect()
        return write_validated(
            lake, validated, counts, load_id, build_lineage_columns(), rebuild
        )


def write_validated(
    lake: Lakehouse,
    validated: RowsByDataset,
    counts: Sequence[Row],
    load_id: str,
    lineage: LineageColumns,
    rebuild: bool = False,
) -> list[LoadReport]:
    """Quarantine rejected rows, upsert accepted rows, and return a report for each file in `counts`.

    `validated` comes from `screened_together`, and `counts` from `count_rows_by_file`.
    """
    reports = _build_reports(lake, validated, counts, load_id)
    names_with_rejects = {report.dataset for report in reports if report.rejected_rows}
    writes = build_quarantine_writes(
        lake,
        {ds: df for ds, df in validated.items() if ds.name in names_with_rejects},
        lineage,
    )
    write_all(
        lake.spark,
        writes + build_table_writes(lake, validated, lineage, load_id, rebuild),
    )
    for report in reports:
        log.log(
            (
                logging.INFO
                if report.loaded and not report.unchecked_parents
                else logging.WARNING
            ),
            "%s",
            report,
        )
    return reports


@contextmanager
def screened_together(
    lake: Lakehouse, raw: RowsByDataset, load_id: str
) -> Iterator[RowsByDataset]:
    """Validate files from multiple datasets, keeping the results materialized until the context exits.

    A child file's foreign keys are checked only against parent rows from earlier files.
    """
    validated: dict[Dataset, DataFrame] = {}

    def validate_dataset(dataset: Dataset) -> DataFrame:
        parents = _parents(lake.target(dataset), raw[dataset], validated, load_id)
        return materialize(validate_rows(raw[dataset], dataset, parents), dense=True)

    with scratch_scope(lake.spark):
        for level in group_by_dependency_level(raw):
            validated.update(
                zip(level, run_concurrently(lake.spark, validate_dataset, level))
            )
        yield validated


def _parents(
    target: LoadTarget, raw_df: DataFrame, validated: RowsByDataset, load_id: str
) -> Parents:
    incoming = {
        dataset.name: accepted_rows(df, dataset) for dataset, df in validated.items()
    }

    def get_parent_keys(fk: ForeignKey) -> ParentKeys | None:
        snapshot = target.parent_tables[fk.parent].snapshot_before(load_id)
        existing_df = fk.needed_by(raw_df, snapshot.read()) if snapshot else None
        if fk.parent in incoming:
            return ParentKeys.arriving(
                incoming[fk.parent], fk.parent_column, FILE_ID, existing_df
            )
        return ParentKeys.of(existing_df, fk.parent_column) if snapshot else None

    foreign_keys = target.dataset.parents
    return dict(
        zip(
            foreign_keys,
            run_concurrently(target.table.spark, get_parent_keys, foreign_keys),
        )
    )


def build_quarantine_writes(
    lake: Lakehouse,
    validated: RowsByDataset,
    lineage: LineageColumns,
    load_id: str | None = None,
) -> list[WriteTask]:
    """Build tasks that quarantine each dataset's rejected rows. With a `load_id`, all files share one partition."""
    return [
        partial(
            lake.quarantine(dataset).append,
            dataset,
            rejected(df).withColumns(lineage),
            load_id,
        )
        for dataset, df in validated.items()
    ]


def build_table_writes(
    lake: Lakehouse,
    validated: RowsByDataset,
    lineage: LineageColumns,
    load_id: str,
    rebuild: bool = False,
) -> list[WriteTask]:
    """Build tasks that write and journal each dataset's accepted rows. For each key, the latest file wins."""

    def write_table(dataset: Dataset) -> None:
        table = lake.table(dataset)
        latest_df = current_rows(validated[dataset], dataset)
        if rebuild:
            table.overwrite(latest_df, load_id, create_empty=False)
        else:
            table.upsert(latest_df, dataset.key, load_id, unique=True)

    def append_to_journal(dataset: Dataset) -> None:
        lake.target(dataset).journal.append(
            accepted_rows(validated[dataset], dataset).withColumns(lineage)
        )

    return [
        partial(step, dataset)
        for dataset in validated
        for step in (write_table, append_to_journal)
    ]


def count_rows_by_file(
    validated: RowsByDataset, snapshots: Mapping[Dataset, Snapshot | None] | None = None
) -> DataFrame:
    """Compute `COUNT_COLUMNS` per `dataset` and `file_id`.

    A key's first accepted row counts as an insert unless the key already exists in `snapshots`.
    """

    def build_deltas(dataset: Dataset, df: DataFrame) -> DataFrame:
        is_first = f"{REJECT_REASONS} IS NULL AND {FILE_ID} = {FIRST_FILE}"
        deltas = df.selectExpr(
            FILE_ID, "1", f"int({REJECT_REASONS} IS NOT NULL)", f"int({is_first})"
        )
        if snapshot := (snapshots or {}).get(dataset):
            first_rows = df.filter(is_first)
            key = list(dataset.key)
            existing = snapshot.read().select(*key)
            # Materializing shows Spark how few keys match, so it broadcasts them instead of shuffling the input rows.
            updates = first_rows.join(
                (
                    existing
                    if is_small(existing)
                    else materialize(filter_by_keys(existing, first_rows.select(*key)))
                ),
                key,
            )
            deltas = deltas.union(updates.selectExpr(FILE_ID, "0", "0", "-1"))
        return deltas.toDF(FILE_ID, *COUNT_COLUMNS).withColumn(
            "dataset", lit(dataset.name)
        )

    per_file = union_all(build_deltas(*item) for item in validated.items()).groupBy(
        "dataset", FILE_ID
    )
    return per_file.agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])


def get_pre_load_snapshots(
    lake: Lakehouse, load_id: str
) -> dict[Dataset, Snapshot | None]:
    """Return each curated table's snapshot from before the given load."""
    return {
        dataset: lake.table(dataset).snapshot_before(load_id)
        for dataset in lake.datasets
    }


def _build_reports(
    lake: Lakehouse, validated: RowsByDataset, counts: Sequence[Row], load_id: str
) -> list[LoadReport]:
    reports: list[LoadReport] = []
    first_loaded_ids: dict[str, int] = {}
    for dataset in validated:
        parent_tables = lake.target(dataset).parent_tables
        missing_parents = [
            name
            for name, table in parent_tables.items()
            if table.snapshot_before(load_id) is None
        ]
        for _, file_id, raw_rows, rejected_rows, _ in sorted(
            row for row in counts if row.dataset == dataset.name
        ):
            unchecked = [
                name
                for name in missing_parents
                if first_loaded_ids.get(name, file_id) >= file_id
            ]
            reports.append(
                LoadReport.from_counts(
                    str(file_id), dataset.name, raw_rows, rejected_rows, unchecked
                )
            )
            if reports[-1].loaded:
                first_loaded_ids.setdefault(dataset.name, file_id)
    return sorted(reports, key=lambda report: int(report.batch_id))
