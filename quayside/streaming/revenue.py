"""A materialized daily revenue report, refreshed incrementally from the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quayside.lakehouse import Lakehouse
from quayside.plans.shop import ORDERS
from quayside.reports.sales import compute_daily_revenue
from quayside.streaming.loads import stream_files

_REPORT_NAME = "daily_revenue"


def read_revenue_report(lake: Lakehouse) -> DataFrame:
    """Read the order count and revenue for each date with orders, as of the last refresh."""
    return lake.derived(_REPORT_NAME).read(
        if_missing="date date, orders bigint, revenue double"
    )


def refresh_revenue_report(lake: Lakehouse) -> None:
    """Recompute the dates whose partitions changed since the last refresh.

    Applying deltas could never remove a NaN from a total. Recomputing can, and it also drops dates
    with no remaining orders while reading only the partitions affected by the upsert. The report's
    load ID records the orders table version it was computed from.
    """
    orders_table = lake.table(ORDERS)
    report_snapshot = lake.derived(_REPORT_NAME).snapshot()
    orders_snapshot = orders_table.snapshot()
    processed_version = int(report_snapshot.load_id) if report_snapshot else 0
    if orders_snapshot is None or orders_snapshot.version == processed_version:
        return
    changed_partitions = orders_snapshot.changed_since(
        orders_table.snapshot(processed_version)
    )
    revenue_df = compute_daily_revenue(orders_snapshot.read(changed_partitions))
    if report_snapshot:
        revenue_df = revenue_df.union(
            report_snapshot.read().filter(
                ~col("date").cast("string").isin([day for (day,) in changed_partitions])
            )
        )
    lake.derived(_REPORT_NAME).overwrite(
        revenue_df.hint("rebalance"), load_id=str(orders_snapshot.version)
    )


def stream_revenue(lake: Lakehouse, interval: str | None = None) -> StreamingQuery:
    """Load order files as they arrive and refresh the report after every trigger."""
    return stream_files(
        lake, ORDERS, interval=interval, after_load=lambda: refresh_revenue_report(lake)
    )
