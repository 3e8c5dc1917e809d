"""Rebuild stored tables from the raw history."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from quayside.jobs.backlog import load_backlog
from quayside.jobs.load import retry_refused
from quayside.lakehouse import Lakehouse
from quayside.plans.dataset import Dataset, group_by_dependency_level
from quayside.plans.history import RawHistory
from quayside.scratch import materialize, scratch_scope
from quayside.session import run_concurrently
from quayside.sources.journal import BATCH_ID
from quayside.sources.quarantine import Quarantine, get_rejects_with_batch_id
from quayside.sources.run_log import LoadReport

log = logging.getLogger(__name__)


def backfill(lake: Lakehouse, history: RawHistory) -> list[LoadReport]:
    """Rebuild all tables in dependency order, fully loading each parent before validating its children.

    The original arrival order of the files therefore causes no orphans. Rerunning the backfill produces
    the same tables.
    """
    reports: list[LoadReport] = []
    for level in group_by_dependency_level(lake.datasets):
        raw_by_dataset = {dataset: history.raw(dataset) for dataset in level}
        reports += load_backlog(
            lake, raw_by_dataset, f"backfill-{uuid.uuid4().hex}", rebuild=True
        )
    lake.run_log.record(reports)
    return reports


def rebuild_curated(
    lake: Lakehouse, history: RawHistory, datasets: Sequence[Dataset] = ()
) -> None:
    """Rebuild and register the curated tables (all by default) as if the files were loaded in arrival order."""

    def rebuild_table(dataset: Dataset) -> None:
        retry_refused(
            lambda: lake.table(dataset).overwrite(
                history.curated(dataset), create_empty=False
            )
        )
        lake.refresh_catalog(dataset)

    run_concurrently(lake.spark, rebuild_table, datasets or lake.datasets)


def replay(lake: Lakehouse, history: RawHistory, dataset: Dataset) -> None:
    """Rebuild and register a table without its latest file, then upsert that file and refresh the catalog.

    Comparing the two resulting table versions shows what the latest file changed.
    """
    table, (backlog_df, latest_df) = lake.table(dataset), history.backlog_and_newest(
        dataset
    )
    retry_refused(lambda: table.overwrite(backlog_df, create_empty=False))
    lake.refresh_catalog(dataset)
    with scratch_scope(lake.spark):
        retry_refused(
            partial(table.upsert, materialize(latest_df), dataset.key, unique=True)
        )
    lake.refresh_catalog(dataset)


def rebuild_quarantine(
    quarantine: Quarantine, history: RawHistory, dataset: Dataset
) -> dict[str, int]:
    """Quarantine every rejected row in the dataset's history and return the row counts by batch id."""
    retry_refused(
        lambda: quarantine.append(
            dataset, get_rejects_with_batch_id(history.screened(dataset))
        )
    )
    counts = dict(quarantine.read(dataset).groupBy(BATCH_ID).count().collect())
    for batch_id, count in counts.items():
        log.info("batch %s (%s): %d rejected", batch_id, dataset.name, count)
    return counts
