"""Ingest all pending files, either in a few bulk passes or as concurrent per-file loads."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target

from quayside.functions.object_keys import raw_prefix
from quayside.jobs.ingest import (
    Alert,
    archive_loaded,
    ingest_file,
    ingest_together,
    log_failure,
)
from quayside.jobs.load import LoadSlot
from quayside.lakehouse import Lakehouse
from quayside.plans.dataset import Dataset
from quayside.sources.run_log import LoadReport, next_attempt_batch_id


def sweep_raw_zone(
    lake: Lakehouse,
    retry_failed: bool = False,
    alert: Alert = log_failure,
    datasets: Sequence[Dataset] = (),
) -> list[LoadReport]:
    """Ingest the unprocessed objects in the raw zone, optionally limited to the prefixes of `datasets`.

    Objects are processed oldest first, regardless of name. An object that lands again under the same key is a
    new batch. With `retry_failed`, previously failed objects are retried as well, each attempt under its own
    batch id. All state is derived from the object listing and the run log, so a sweep also completes the
    work of an interrupted one.
    """
    objects = {
        obj.batch_id: obj.key
        for obj in lake.zone.raw_objects(*(raw_prefix(ds.name) for ds in datasets))
    }
    last_runs = {
        batch_id: run
        for (_, batch_id), run in lake.run_log.last_attempts(objects).items()
    }
    unarchived, pending = [], {}
    for batch_id, key in objects.items():
        run = last_runs.get(batch_id)
        if run is None:
            pending[batch_id] = key
        elif run.loaded and not run.archive_key:
            unarchived.append(run)
        elif retry_failed and not run.loaded:
            pending[next_attempt_batch_id(run.batch_id)] = key
    return archive_loaded(lake, unarchived) + ingest_together(lake, pending, alert)


def next_batch_id(lake: Lakehouse, key: str) -> str:
    """Return the batch id for the next run of the object at `key`, so later sweeps recognize it as processed."""
    raw_object = lake.zone.find(key)
    if raw_object is None:
        return uuid.uuid4().hex
    runs = lake.run_log.last_attempts([raw_object.batch_id]).values()
    return next(
        (next_attempt_batch_id(run.batch_id) for run in runs), raw_object.batch_id
    )


def ingest_side_by_side(
    lake: Lakehouse,
    keys: Mapping[str, str],
    alert: Alert = log_failure,
    max_workers: int = 12,
) -> list[LoadReport]:
    """Ingest objects concurrently, with the same result as ingesting them sequentially.

    `keys` maps batch ids to object keys in arrival order. A file is validated as soon as the parent files
    that preceded it are loaded, against the table versions they produced, and is written once the previous
    file of the same dataset is done. Readers are never blocked and always see complete table versions.
    """
    base_versions = {
        dataset.name: lake.table(dataset).version() for dataset in lake.datasets
    }

    def ingest(
        key: str, batch_id: str, predecessors: Mapping[str, Future]
    ) -> tuple[LoadReport, int]:
        def wait_for_version(name: str) -> int:
            return (
                predecessors[name].result()[1]
                if name in predecessors
                else base_versions[name]
            )

        dataset = lake.route(key)
        if dataset is None:
            return ingest_file(lake, key, batch_id, alert), 0
        parent_versions = {
            fk.parent: wait_for_version(fk.parent)
            for fk in dataset.parents
            if fk.parent in base_versions
        }
        slot = LoadSlot(parent_versions, wait=lambda: wait_for_version(dataset.name))
        report = ingest_file(lake, key, batch_id, alert, slot)
        # Wait even if the load failed early, so that the next file cannot write out of order.
        slot.wait()
        return report, lake.table(dataset).version()

    # Loads start in order and wait only for earlier ones, so the pool cannot deadlock.
    with ThreadPoolExecutor(max_workers) as pool:
        futures, last_futures = [], {}
        for batch_id, key in keys.items():
            futures.append(
                pool.submit(
                    inheritable_thread_target(lake.spark)(ingest),
                    key,
                    batch_id,
                    dict(last_futures),
                )
            )
            if routed_dataset := lake.route(key):
                last_futures[routed_dataset.name] = futures[-1]
        return [future.result()[0] for future in futures]
