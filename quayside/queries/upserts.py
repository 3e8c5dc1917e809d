"""Queries that run upserts, replays, redrives, rollbacks and backfills, and report their effects on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from quayside.jobs.backlog import load_backlog
from quayside.jobs.load import load_batch
from quayside.jobs.rebuild import backfill, replay
from quayside.jobs.redrive import redrive_orphans
from quayside.jobs.rollback import REMOVED, rollback_batch
from quayside.lakehouse import Lakehouse
from quayside.operators.dedupe import deduplicate_non_null_keys
from quayside.operators.upsert import PREVIOUS, with_previous
from quayside.plans.dataset import Dataset
from quayside.plans.history import RawHistory
from quayside.plans.screening import FILE_ID
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.reports.changes import (
    count_changes,
    find_order_date_changes,
    compute_revenue_restatements,
    build_version_history,
)
from quayside.sources.journal import ARRIVAL, BATCH_ID


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a cart slots table keyed by order and cart position; keys containing a null never match."""
    history = RawHistory(spark, data_dir)
    table = Lakehouse.scratch(spark).derived("cart_slots")
    key = ["order_id", "add_to_cart_order"]
    slots_df = history.raw(ORDER_ITEMS).select(*key, "id", "product_id", FILE_ID)
    backlog_df, latest_df = history.split_off_newest(ORDER_ITEMS, slots_df)
    table.overwrite(deduplicate_non_null_keys(backlog_df, key, precedence=[FILE_ID]))
    table.upsert(deduplicate_non_null_keys(latest_df, key), key, unique=True)
    return table.read()


def upsert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after replaying its oldest file twice, which restores that file's values and adds no rows."""
    lake = Lakehouse.scratch(spark)
    history = RawHistory(spark, data_dir)
    load_backlog(lake, {ORDERS: history.raw(ORDERS)}, "history")
    oldest_file_df = history.raw(ORDERS).filter(
        col(FILE_ID) == history.file_range(ORDERS).oldest
    )
    for batch_id in ("replay-1", "replay-2"):
        load_batch(lake.target(ORDERS), oldest_file_df, batch_id)
    return lake.curated(ORDERS)


def upsert_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrections that moved an order to another date, and any rows left in the old partition."""
    lake = Lakehouse.scratch(spark)
    history = RawHistory(spark, data_dir)
    replay(lake, history, ORDERS)
    return find_order_date_changes(history.accepted(ORDERS), lake.curated(ORDERS))


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated and unchanged rows per file, with the table's row count after each load."""
    history = RawHistory(spark, data_dir)

    def count_changes_per_file(dataset: Dataset) -> DataFrame:
        file_ids_df = history.raw(dataset).select(FILE_ID).distinct()
        return file_ids_df.join(
            count_changes(history.accepted(dataset), dataset), FILE_ID, "left"
        ).fillna(0)

    cumulative_window = Window.partitionBy("dataset").orderBy(FILE_ID)
    return history.for_each_dataset(count_changes_per_file).withColumn(
        "table_rows", F.sum("inserted_rows").over(cumulative_window)
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's version history, including versions overwritten by upserts."""
    return build_version_history(
        RawHistory(spark, data_dir).accepted(PRODUCTS), PRODUCTS
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restatements of previously reported daily revenue caused by each file's late orders and corrections."""
    return compute_revenue_restatements(RawHistory(spark, data_dir).accepted(ORDERS))


def backfill_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the order items table, loading all orders and products first."""
    lake = Lakehouse.scratch(spark)
    backfill(lake, RawHistory(spark, data_dir))
    return lake.curated(ORDER_ITEMS)


def redrive_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, redrive the quarantined orphan items, and return the outcome of each."""
    lake = Lakehouse.scratch(spark)
    load_backlog(lake, RawHistory(spark, data_dir).all_raw(), "history")
    file_id = col(BATCH_ID).cast("long").alias(FILE_ID)
    return redrive_orphans(lake, ORDER_ITEMS).select(
        file_id, "id", "order_id", "product_id", "outcome"
    )


def rollback_orders_file(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Load all files, then roll back one orders file, by default the one that replaced the most stored orders.

    For each order in that file, return the rollback action, the current row and the number of orphaned items.
    """
    lake = Lakehouse.scratch(spark)
    load_backlog(lake, RawHistory(spark, data_dir).all_raw(), "history")
    actions_df = rollback_batch(
        lake, ORDERS, batch_id or _find_batch_with_most_updates(lake, ORDERS)
    )
    removed_orders_df = actions_df.filter(col("action") == REMOVED).select("order_id")
    orphans_df = lake.curated(ORDER_ITEMS).join(
        removed_orders_df, "order_id", "left_semi"
    )
    orphan_counts_df = orphans_df.groupBy("order_id").agg(
        count("*").alias("orphaned_items")
    )
    affected_orders_df = actions_df.join(lake.curated(ORDERS), "order_id", "left")
    return affected_orders_df.join(orphan_counts_df, "order_id", "left").fillna(
        0, ["orphaned_items"]
    )


def _find_batch_with_most_updates(lake: Lakehouse, dataset: Dataset) -> str:
    accepted_df = (
        lake.target(dataset).journal.read().select(*dataset.key, BATCH_ID, ARRIVAL)
    )
    versions_df = with_previous(accepted_df, dataset.key, ARRIVAL)
    update_counts_df = versions_df.groupBy(ARRIVAL, BATCH_ID).agg(
        count(PREVIOUS).alias("replaced")
    )
    return (
        update_counts_df.agg(max_by(BATCH_ID, struct("replaced", ARRIVAL))).first()[0]
        or ""
    )
