"""Reject reason reports and row count reconciliation. `validated` is always the output of `validate_rows`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    split,
    when,
)

from quayside.functions.sql_text import literal
from quayside.functions.times import seconds_between
from quayside.operators.dedupe import duplicate_reason
from quayside.operators.foreign_keys import ForeignKey
from quayside.operators.joins import union_all
from quayside.operators.rules import REJECT_REASONS, all_rules_pass_sql
from quayside.operators.upsert import has_complete_key
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID, LAST_FILE


def count_rule_failures(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count checked and failed rows per file and rule. Supports batch and streaming input.

    Counters are aggregated in a single state row per file, then unpivoted to one row per rule.
    """
    counters = [
        expr(f"count_if({rule.broken}) AS rule_{index}")
        for index, rule in enumerate(dataset.rules)
    ]
    stack_args = ", ".join(
        f"{literal(rule.name)}, rule_{index}"
        for index, rule in enumerate(dataset.rules)
    )
    return (
        raw.groupBy(FILE_ID)
        .agg(count("*").alias("checked_rows"), *counters)
        .selectExpr(
            FILE_ID,
            "checked_rows",
            f"stack({len(counters)}, {stack_args}) AS (rule, failed_rows)",
        )
        .selectExpr(
            FILE_ID,
            "rule",
            "checked_rows",
            "failed_rows",
            "failed_rows / checked_rows AS failure_rate",
        )
    )


def count_reject_reasons(validated: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rejected rows per file and reason, with their share of the file and how many had no other reason."""
    is_duplicate = col(REJECT_REASONS) == duplicate_reason(dataset.key)
    return (
        validated.groupBy(FILE_ID, REJECT_REASONS)
        .agg(count("*").alias("rows"))
        .withColumn("raw_rows", F.sum("rows").over(Window.partitionBy(FILE_ID)))
        .withColumn(
            "reason",
            explode(
                when(is_duplicate, array(REJECT_REASONS)).otherwise(
                    split(REJECT_REASONS, ",")
                )
            ),
        )
        .groupBy(FILE_ID, "reason")
        .agg(
            expr("sum(rows) AS rejected_rows"),
            expr(f"sum(if(reason = {REJECT_REASONS}, rows, 0)) AS sole_rows"),
            expr("sum(rows) / max(raw_rows) AS share"),
        )
    )


def classify_row_outcomes(validated: DataFrame) -> DataFrame:
    """Add an `outcome` to each raw row: its reject reasons, 'replaced' or 'current'.

    `current_file_id` is the source file of the table's current row for the same key, or null if there is none.
    """
    accepted_outcome = when(col(FILE_ID) == col(LAST_FILE), "current").otherwise(
        "replaced"
    )
    return validated.withColumns(
        {
            "outcome": coalesce(REJECT_REASONS, accepted_outcome),
            "current_file_id": col(LAST_FILE),
        }
    )


def reconcile_row_counts(validated: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each file's raw rows by mutually exclusive category: duplicate, invalid, orphan, replaced or current."""
    is_duplicate = col(REJECT_REASONS) == duplicate_reason(dataset.key)
    is_orphan = col(REJECT_REASONS).isin([fk.reason for fk in dataset.parents])
    return validated.groupBy(FILE_ID).agg(
        count("*").alias("raw_rows"),
        count_if(is_duplicate).alias("duplicate_rows"),
        count_if(~is_duplicate & ~is_orphan).alias("invalid_rows"),
        count_if(is_orphan).alias("orphan_rows"),
        expr(
            f"count_if({REJECT_REASONS} IS NULL AND {FILE_ID} < {LAST_FILE}) AS replaced_rows"
        ),
        expr(
            f"count_if({REJECT_REASONS} IS NULL AND {FILE_ID} = {LAST_FILE}) AS current_rows"
        ),
    )


def find_never_accepted_keys(validated: DataFrame, dataset: Dataset) -> DataFrame:
    """Return keys that were never accepted from any file, so the source can resend them.

    `had_good_row` flags keys that were lost only because deduplication kept an invalid row over a valid one.
    """
    non_duplicate_file_id = when(
        col(REJECT_REASONS) != duplicate_reason(dataset.key), col(FILE_ID)
    )
    return (
        validated.filter(isnull(LAST_FILE) & has_complete_key(dataset.key))
        .groupBy(*dataset.key)
        .agg(
            count("*").alias("rejected_rows"),
            F.max(FILE_ID).alias("last_file_id"),
            max_by(REJECT_REASONS, non_duplicate_file_id).alias("last_reasons"),
            bool_or(expr(all_rules_pass_sql(dataset.rules))).alias("had_good_row"),
        )
    )


def count_orphans_by_parent(validated: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Count the `orphan_rows` rejected for each missing parent key."""
    orphans = validated.filter(col(REJECT_REASONS) == foreign_key.reason)
    return orphans.groupBy(foreign_key.column).agg(count("*").alias("orphan_rows"))


def compute_late_parent_delays(
    validated: DataFrame,
    accepted_parents: Mapping[ForeignKey, DataFrame],
    files: DataFrame,
) -> DataFrame:
    """Count orphans with a late-arriving parent per file and reason, with the mean and max delay in hours."""
    parent_key = coalesce(
        *[
            when(col(REJECT_REASONS) == fk.reason, col(fk.column))
            for fk in accepted_parents
        ]
    )
    orphans = (
        validated.filter(
            col(REJECT_REASONS).isin([fk.reason for fk in accepted_parents])
        )
        .groupBy(FILE_ID, col(REJECT_REASONS).alias("reason"), parent_key.alias("key"))
        .agg(count("*").alias("rows"))
    )
    first_parent_files = union_all(
        parent.groupBy(col(fk.parent_column).alias("key"))
        .agg(F.min(FILE_ID).alias("parent_file"))
        .withColumn("reason", lit(fk.reason))
        for fk, parent in accepted_parents.items()
    )
    arrivals = files.select(FILE_ID, "arrived_at")
    delay_hours = (
        seconds_between(col("arrived_at"), col("parent_arrived_at")).cast("double")
        / 3600
    )
    return (
        orphans.join(first_parent_files, ["reason", "key"], "left")
        .join(arrivals, FILE_ID, "left")
        .join(arrivals.toDF("parent_file", "parent_arrived_at"), "parent_file", "left")
        .withColumn("hours", delay_hours)
        .groupBy(FILE_ID, "reason")
        .agg(
            expr("sum(rows) AS orphan_rows"),
            expr("sum(if(parent_file IS NULL, 0, rows)) AS resolved_rows"),
            expr(
                "sum(hours * rows) / sum(rows) FILTER (WHERE hours IS NOT NULL) AS mean_wait_hours"
            ),
            expr("max(hours) AS max_wait_hours"),
        )
    )
