"""Queries that build quarantine tables and report on rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.rebuild import rebuild_quarantine
from quayside.plans.dataset import Dataset
from quayside.plans.history import RawHistory
from quayside.plans.screening import FILE_ID
from quayside.plans.shop import (
    ITEM_ORDER_FK,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_DATASETS,
)
from quayside.reports import rejects
from quayside.scratch import create_scratch_dir
from quayside.sources.inputs import landed_files
from quayside.sources.quarantine import Quarantine


def _build_quarantine_table(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> DataFrame:
    history = RawHistory(spark, data_dir)
    quarantine = Quarantine(spark, create_scratch_dir(spark))
    for dataset in datasets:
        rebuild_quarantine(quarantine, history, dataset)
    return quarantine.read(*datasets)


def quarantine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of rejected product rows, with reasons and batch ID."""
    return _build_quarantine_table(spark, data_dir, PRODUCTS)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of rejected order rows, unparsed, with reasons and batch ID."""
    return _build_quarantine_table(spark, data_dir, ORDERS)


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of duplicate, invalid and orphaned item rows."""
    return _build_quarantine_table(spark, data_dir, ORDER_ITEMS)


def quarantine_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one quarantine table for all three datasets, evolving its schema to add each one's columns."""
    return _build_quarantine_table(spark, data_dir, *SHOP_DATASETS)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per file and individual reject reason."""
    history = RawHistory(spark, data_dir)
    return history.for_each_dataset(
        lambda dataset: rejects.count_reject_reasons(history.screened(dataset), dataset)
    )


def rule_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate per item file and rule over all raw rows, including duplicates."""
    return rejects.count_rule_failures(
        RawHistory(spark, data_dir).raw(ORDER_ITEMS), ORDER_ITEMS
    )


def classify_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw item row's load outcome and the file that supplied the current row for its ID."""
    outcomes_df = rejects.classify_row_outcomes(
        RawHistory(spark, data_dir).screened(ORDER_ITEMS)
    )
    return outcomes_df.select(
        FILE_ID, "id", "order_id", "product_id", "outcome", "current_file_id"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's raw row count against its rejected, replaced and current rows."""
    history = RawHistory(spark, data_dir)
    return history.for_each_dataset(
        lambda dataset: rejects.reconcile_row_counts(history.screened(dataset), dataset)
    )


def unresolved_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were rejected and never accepted, with the number of item rows each one blocks."""
    history = RawHistory(spark, data_dir)
    orphan_counts_df = rejects.count_orphans_by_parent(
        history.screened(ORDER_ITEMS), ITEM_ORDER_FK
    )
    blocked_counts_df = orphan_counts_df.toDF("order_id", "blocked_item_rows")
    unresolved_df = rejects.find_never_accepted_keys(history.screened(ORDERS), ORDERS)
    return unresolved_df.join(blocked_counts_df, "order_id", "left").fillna(
        0, ["blocked_item_rows"]
    )


def late_parent_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items orphaned by late-arriving orders or products, and measure the arrival delays."""
    history = RawHistory(spark, data_dir)
    parents = {
        fk: history.accepted(history.dataset(fk.parent)) for fk in ORDER_ITEMS.parents
    }
    return rejects.compute_late_parent_delays(
        history.screened(ORDER_ITEMS), parents, landed_files(spark, data_dir)
    )
