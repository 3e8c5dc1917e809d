"""Roll back a batch that was loaded by mistake, preserving changes from later batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from quayside.jobs.load import retry_refused
from quayside.jobs.redrive import SUPERSEDED
from quayside.lakehouse import Lakehouse
from quayside.operators.dedupe import deduplicate
from quayside.operators.joins import filter_by_keys
from quayside.operators.upsert import has_complete_key
from quayside.plans.dataset import Dataset
from quayside.scratch import materialize, scratch_scope
from quayside.sources.journal import ARRIVAL, BATCH_ID

RESTORED = "restored"
REMOVED = "removed"


def rollback_batch(lake: Lakehouse, dataset: Dataset, batch_id: str) -> DataFrame:
    """Revert a batch's changes to the table and return each of the batch's keys with its `action`.

    A key is `superseded` if a later batch also wrote it, `restored` if it has a previous version, and otherwise
    `removed`. Actions are derived from the journal. Other tables, the quarantine and rows without a complete
    key are not modified. Rolling back a batch is idempotent; to reload its file, use a new batch id.
    """
    target = lake.target(dataset)
    audit_table = lake.derived(f"{dataset.name}_rollback")
    key = list(dataset.key)
    target.journal.withdraw(batch_id)
    history = target.journal.read().filter(has_complete_key(key))
    with scratch_scope(lake.spark):
        batch = materialize(
            history.filter(col(BATCH_ID) == batch_id)
            .groupBy(*key)
            .agg(F.max(ARRIVAL).alias("_own"))
        )
        latest = deduplicate(
            filter_by_keys(history.filter(target.journal.stands()), batch.select(*key)),
            key,
            [ARRIVAL],
        )
        action = (
            when(isnull(ARRIVAL), REMOVED)
            .when(col(ARRIVAL) > col("_own"), SUPERSEDED)
            .otherwise(RESTORED)
        )
        plan = (
            batch.join(latest, key, "left")
            .withColumn("action", action)
            .drop("_own", BATCH_ID, ARRIVAL)
        )
        retry_refused(lambda: audit_table.overwrite(plan))
    changes = (
        audit_table.read()
        .filter(col("action") != SUPERSEDED)
        .withColumn("action", col("action") == REMOVED)
    )
    retry_refused(
        lambda: target.table.upsert(changes, key, delete_flag="action", unique=True)
    )
    lake.refresh_catalog(dataset)
    return audit_table.read().select(*key, "action")
