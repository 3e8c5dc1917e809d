"""Data quality queries: raw file profiling and curated table audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.history import RawHistory
from quayside.plans.shop import ITEM_ORDER_FK, ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.reports.audits import department_conflicts, order_findings, order_gaps
from quayside.reports.profiles import (
    profile_columns,
    estimate_hot_keys,
    find_duplicate_files,
    find_orphan_keys,
)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and value ranges for every column of every raw file."""
    history = RawHistory(spark, data_dir)
    return history.for_each_dataset(
        lambda dataset: profile_columns(history.raw(dataset), dataset)
    )


def reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each file's overlap with earlier files; loading a re-upload can overwrite newer corrections."""
    history = RawHistory(spark, data_dir)
    return history.for_each_dataset(
        lambda dataset: find_duplicate_files(history.raw(dataset), dataset)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ID values account for at least 1% of the raw item rows."""
    return estimate_hot_keys(
        RawHistory(spark, data_dir).raw(ORDER_ITEMS),
        ["id", "order_id", "user_id", "product_id"],
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs referenced by raw items but missing from accepted orders, with their item counts."""
    history = RawHistory(spark, data_dir)
    return find_orphan_keys(
        history.raw(ORDER_ITEMS), ITEM_ORDER_FK, history.accepted(ORDERS)
    ).toDF("order_id", "item_rows")


def order_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders without items, items without an order, and user or date mismatches."""
    history = RawHistory(spark, data_dir)
    return order_findings(history.curated(ORDERS), history.curated(ORDER_ITEMS))


def department_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose department name differs from the most common name for their department ID."""
    return department_conflicts(RawHistory(spark, data_dir).curated(PRODUCTS))


def order_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's reported days since the prior order with the gap computed from the user's history."""
    history = RawHistory(spark, data_dir)
    return order_gaps(history.curated(ORDERS), history.curated(ORDER_ITEMS))
