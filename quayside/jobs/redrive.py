"""Reprocess rows rejected only for a missing parent. Files that failed entirely are retried by the sweep job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from quayside.jobs.load import retry_refused
from quayside.lakehouse import Lakehouse
from quayside.operators.foreign_keys import check_parents
from quayside.operators.joins import prefilter_if_large
from quayside.operators.rules import REJECT_REASONS
from quayside.operators.shuffles import repartition_by_key, estimate_partitions
from quayside.operators.upsert import has_complete_key
from quayside.plans.dataset import Dataset
from quayside.plans.screening import apply_conversions
from quayside.scratch import scratch_scope
from quayside.sources.journal import ARRIVAL, BATCH_ID

MERGED = "merged"
SUPERSEDED = "superseded"


def redrive_orphans(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    """Upsert quarantined orphans whose parents now exist; return each orphan with its batch id and `outcome`.

    An orphan replaces an older stored row, but must not overwrite a newer one. It is `superseded` if a later
    batch has an accepted row in the journal or a resolved orphan with the same key. A stored row that is
    missing from the journal is treated as newer. Orphans from rolled-back batches are skipped.

    The quarantine is an audit record and isn't modified, so a second redrive upserts the same values again.
    Outcomes are written to the derived table `<dataset>_redrive`, which has one version per redrive.
    """
    target = lake.target(dataset)
    audit_table = lake.derived(f"{dataset.name}_redrive")
    is_orphan = (
        col(REJECT_REASONS).isin([fk.reason for fk in dataset.parents])
        & target.journal.stands()
    )
    orphans = (
        target.quarantine.read(dataset, with_arrival=True)
        .filter(is_orphan)
        .drop(REJECT_REASONS)
    )
    with scratch_scope(lake.spark):
        partitions = estimate_partitions(
            orphans, target.journal.read(), lake.curated(dataset)
        )
        rechecked = repartition_by_key(
            check_parents(orphans, target.stored_parents(orphans)),
            dataset.key,
            partitions,
        )
        latest_arrivals = _get_latest_arrivals(
            lake, dataset, orphans.select(*dataset.key), partitions
        )
        retry_refused(
            lambda: audit_table.overwrite(
                _resolve_outcomes(rechecked, latest_arrivals, dataset)
            )
        )
    outcomes = audit_table.read()
    merged = apply_conversions(
        outcomes.filter(col("outcome") == MERGED).drop("outcome"), dataset
    )
    target.journal.append(merged)
    retry_refused(
        lambda: target.table.upsert(
            merged.drop(BATCH_ID, ARRIVAL), dataset.key, unique=True
        )
    )
    lake.refresh_catalog(dataset)
    return outcomes.drop(ARRIVAL)


def _get_latest_arrivals(
    lake: Lakehouse, dataset: Dataset, keys_df: DataFrame, partitions: int | None
) -> DataFrame:
    """Look up the keys in the curated table and return each one's latest arrival as `_last` (null if unknown)."""
    journal = lake.target(dataset).journal
    key = list(dataset.key)
    versions = repartition_by_key(
        prefilter_if_large(journal.read().filter(journal.stands()), keys_df),
        key,
        partitions,
    )
    stored_keys = repartition_by_key(
        prefilter_if_large(lake.curated(dataset).select(*key), keys_df), key, partitions
    )
    latest_arrivals = versions.groupBy(*key).agg(F.max(ARRIVAL).alias("_last"))
    return stored_keys.join(latest_arrivals, key, "left").withColumn(
        "_stored", lit(True)
    )


def _resolve_outcomes(
    rechecked: DataFrame, arrivals: DataFrame, dataset: Dataset
) -> DataFrame:
    """Set each orphan's `outcome` to `merged`, `superseded` or its remaining reject reason.

    A batch has at most one orphan per key, so window partition size is bounded by the number of batches.
    """
    key = list(dataset.key)
    lineage = struct(ARRIVAL, BATCH_ID)
    latest_resolved = F.max(when(isnull(REJECT_REASONS), lineage)).over(
        Window.partitionBy(*key)
    )
    stored_is_newer = col("_stored") & coalesce(col(ARRIVAL) < col("_last"), lit(True))
    is_superseded = (
        has_complete_key(key) & (lineage < latest_resolved)
    ) | stored_is_newer
    outcome = coalesce(
        REJECT_REASONS, when(is_superseded, SUPERSEDED).otherwise(MERGED)
    )
    return rechecked.join(arrivals, key, "left").select(
        *dataset.columns, BATCH_ID, ARRIVAL, outcome.alias("outcome")
    )
