"""Reports on the changes that each file's upsert made to a table.

`accepted` always holds the full history of upserted rows, each with its `file_id`. Keys are unique within
a file, so a window partitioned by key holds at most one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    struct,
)

from quayside.functions.amounts import finite_or_null
from quayside.operators.joins import lookup_join
from quayside.operators.upsert import PREVIOUS, is_unchanged, with_previous
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID
from quayside.scratch import materialize


def count_changes(accepted: DataFrame, dataset: Dataset) -> DataFrame:
    """Count inserted, changed and unchanged rows for each file that has accepted rows."""
    changes = with_previous(accepted, dataset.key, FILE_ID)
    unchanged_count = count_if(is_unchanged(changes))
    return changes.groupBy(FILE_ID).agg(
        count_if(isnull(PREVIOUS)).alias("inserted_rows"),
        (count(PREVIOUS) - unchanged_count).alias("changed_rows"),
        unchanged_count.alias("unchanged_rows"),
    )


def build_version_history(accepted: DataFrame, dataset: Dataset) -> DataFrame:
    """Build an SCD Type 2 history with file ids as validity bounds. Unchanged rows don't start a new version."""
    changes = with_previous(accepted, dataset.key, FILE_ID)
    key_window = Window.partitionBy(*dataset.key).orderBy(FILE_ID)
    return changes.filter(~is_unchanged(changes)).select(
        *dataset.key,
        row_number().over(key_window).alias("version"),
        *changes.schema[PREVIOUS].dataType.names,
        col(FILE_ID).alias("from_file_id"),
        lead(FILE_ID).over(key_window).alias("to_file_id"),
    )


def find_order_date_changes(
    accepted_orders: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Return orders whose date was changed by a file, with the old date's order count after that file.

    The counts are derived backwards from the current table, so they expose any stale row that a date
    change left in the old partition.
    """
    versions = with_previous(
        accepted_orders.select("order_id", "date", FILE_ID), ["order_id"], FILE_ID
    )
    transitions = materialize(
        versions.selectExpr(
            FILE_ID, "order_id", f"{PREVIOUS}.date AS old_date", "date AS new_date"
        )
    )
    latest_first_window = Window.partitionBy("date").orderBy(desc(FILE_ID))
    remaining_counts = (
        transitions.selectExpr(
            FILE_ID, "stack(2, new_date, 1, old_date, -1) AS (date, change)"
        )
        .groupBy("date", FILE_ID)
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "gained_since", F.sum("change").over(latest_first_window) - col("change")
        )
        .join(stored_orders.groupBy("date").count(), "date", "left")
        .withColumn("old_date_rows", expr("coalesce(count, 0) - gained_since"))
        .selectExpr(f"struct({FILE_ID}, date AS old_date) AS origin", "old_date_rows")
    )
    date_changes = transitions.filter("old_date != new_date").withColumn(
        "origin", struct(FILE_ID, "old_date")
    )
    return lookup_join(date_changes, remaining_counts, "origin").drop("origin")


def compute_revenue_restatements(accepted_orders: DataFrame) -> DataFrame:
    """Compute order count and revenue before and after each file, for the previously reported dates it affects.

    Each order version emits a positive delta in its own file and a retraction in the file that supersedes it.
    Totals are running sums of the deltas aggregated by date and file. Amounts are summed as decimals in
    buckets of nine orders of magnitude, so retracting even a very large amount leaves no rounding error.
    """
    next_file_id = lead(FILE_ID).over(Window.partitionBy("order_id").orderBy(FILE_ID))
    unit_sql = (
        "power(10, 9 * greatest(coalesce(floor((log10(abs(amount)) + 2) / 9), 0), -34))"
    )
    deltas = materialize(
        accepted_orders.select(
            "date",
            FILE_ID,
            finite_or_null("total_amount").alias("amount"),
            next_file_id.alias("ended"),
        )
        .selectExpr(
            "date",
            "amount",
            f"{unit_sql} AS unit",
            f"stack(2, {FILE_ID}, 1, ended, -1) AS ({FILE_ID}, sign)",
        )
        .filter(f"{FILE_ID} IS NOT NULL")
        .groupBy("date", FILE_ID, "unit")
        .agg(
            F.sum("sign").alias("orders"),
            expr("sum(cast(sign * amount / unit AS decimal(38, 18))) AS units"),
        )
    )
    grid = (
        deltas.select("date", FILE_ID)
        .distinct()
        .join(deltas.select("date", "unit").distinct(), "date")
    )
    running_window = Window.partitionBy("date", "unit").orderBy(FILE_ID)
    windows = {
        "before": running_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": running_window,
    }
    totals = {
        f"orders_{name}": F.sum("orders").over(window)
        for name, window in windows.items()
    }
    totals |= {
        f"revenue_{name}": F.sum("units").over(window) * col("unit")
        for name, window in windows.items()
    }
    return (
        grid.join(deltas, ["date", FILE_ID, "unit"], "left")
        .withColumns(totals)
        .groupBy(FILE_ID, "date")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in totals])
        .filter("orders_before > 0")
    )
