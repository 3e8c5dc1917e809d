"""Analyst-facing queries that write the curated tables, register them in the catalog and query them by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.jobs.rebuild import replay, rebuild_curated
from quayside.lakehouse import Lakehouse
from quayside.operators.joins import union_all
from quayside.plans.dataset import Dataset
from quayside.plans.history import RawHistory
from quayside.plans.shop import ORDERS, PRODUCTS, SHOP_DATASETS
from quayside.reports.sales import (
    DAILY_REVENUE_SQL,
    DEPARTMENT_COUNTS_SQL,
    WEEKLY_DEPARTMENT_SALES_SQL,
)
from quayside.session import run_concurrently


def _run_catalog_query(
    spark: SparkSession, data_dir: str, statement: str, *datasets: Dataset
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    rebuild_curated(lake, RawHistory(spark, data_dir), datasets)
    for dataset in datasets:
        # A dataset with no accepted rows has no table; create an empty one so SQL can still query it.
        if not lake.table(dataset).exists():
            lake.table(dataset).overwrite(lake.curated(dataset))
            lake.refresh_catalog(dataset)
    return lake.catalog.sql(statement)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = WEEKLY_DEPARTMENT_SALES_SQL
) -> DataFrame:
    """Run ad hoc SQL against the `products`, `orders` and `order_items` tables."""
    return _run_catalog_query(spark, data_dir, statement, *SHOP_DATASETS)


def department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per department, largest first."""
    return _run_catalog_query(spark, data_dir, DEPARTMENT_COUNTS_SQL, PRODUCTS)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per day."""
    return _run_catalog_query(spark, data_dir, DAILY_REVENUE_SQL, ORDERS)


def presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count via the catalog, or null if the table was never created."""
    lake = Lakehouse.scratch(spark)
    rebuild_curated(lake, RawHistory(spark, data_dir))
    return union_all(
        lake.catalog.row_count(dataset.name).select(
            lit(dataset.name).alias("table_name"), "*"
        )
        for dataset in lake.datasets
    )


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each table, load its latest file, refresh the catalog, and query its partition counts."""
    lake = Lakehouse.scratch(spark)
    history = RawHistory(spark, data_dir)

    def replay_and_count(dataset: Dataset) -> DataFrame:
        replay(lake, history, dataset)
        counts_df = lake.catalog.partition_counts(dataset.name, dataset.partition_by)
        return counts_df.select(lit(dataset.name).alias("table_name"), "*")

    return union_all(run_concurrently(spark, replay_and_count, lake.datasets))


def orders_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 2, 2),
    end_date: date = date(2026, 2, 8),
) -> DataFrame:
    """Return the stored orders from `start_date` to `end_date` inclusive, using partition pruning."""
    lake = Lakehouse.scratch(spark)
    lake.table(ORDERS).overwrite(RawHistory(spark, data_dir).curated(ORDERS))
    return lake.curated(ORDERS).filter(col("date").between(start_date, end_date))
