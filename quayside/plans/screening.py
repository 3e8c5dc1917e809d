"""Validate raw rows and convert accepted rows to curated rows, for any number of files at once.

Raw rows carry `file_id`, which increases in arrival order. Each file is deduplicated independently and
later files take precedence, so one plan over many files is equivalent to loading them sequentially.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import StructType

from quayside.functions.sql_text import join_identifiers, quoted
from quayside.operators.dedupe import mark_duplicates_by_window, split_duplicates
from quayside.operators.foreign_keys import ForeignKey, ParentKeys, check_parents
from quayside.operators.rules import (
    REJECT_REASONS,
    failed_rules_sql,
    filter_valid,
    mark_rejected,
    rejected,
)
from quayside.operators.shuffles import repartition_by_key, estimate_partitions
from quayside.operators.skew import split_off_hot_keys
from quayside.operators.upsert import has_complete_key
from quayside.plans.dataset import Dataset
from quayside.scratch import materialize
from quayside.session import fits_broadcast

FILE_ID = "file_id"
FIRST_FILE = "first_file"
LAST_FILE = "last_file"

_ACCEPTED_FILE_ID = f"if({REJECT_REASONS} IS NULL, {FILE_ID}, NULL)"
_FILE_RANGE_AGGS = {
    FIRST_FILE: f"min({_ACCEPTED_FILE_ID})",
    LAST_FILE: f"max({_ACCEPTED_FILE_ID})",
}

Parents = Mapping[ForeignKey, ParentKeys | None]


def raw_schema(dataset: Dataset) -> StructType:
    """Return the schema of raw rows: the dataset's source columns followed by `file_id`."""
    return StructType([*dataset.schema]).add(FILE_ID, "long")


def validate_rows(raw_df: DataFrame, dataset: Dataset, parents: Parents) -> DataFrame:
    """Add `reject_reasons` to every raw row, in priority order: duplicate, failed rules, orphan.

    `first_file` and `last_file` are the first and last files in which the row's key was accepted.
    """
    non_skewed_df, skewed_df = split_off_hot_keys(raw_df, dataset.key)
    validated_df = _validate_non_skewed_rows(non_skewed_df, dataset, parents)
    if skewed_df is not None:
        validated_df = validated_df.unionByName(
            _validate_skewed_rows(skewed_df, dataset, parents)
        )
    if dataset.requires_key:
        return validated_df
    # A row with a null in its key matches no other, so it is its own first and last version.
    has_key = has_complete_key(dataset.key)
    return validated_df.withColumns(
        {
            name: when(has_key, col(name)).otherwise(expr(_ACCEPTED_FILE_ID))
            for name in _FILE_RANGE_AGGS
        }
    )


def _validate_non_skewed_rows(
    raw_df: DataFrame, dataset: Dataset, parents: Parents
) -> DataFrame:
    """Validate rows, using a single shuffle by key to find both duplicates and each key's file range."""
    if all(fits_broadcast(parent.words) for parent in parents.values() if parent):
        partitioned_df, key = repartition_by_key(
            check_parents(raw_df, parents), dataset.key, estimate_partitions(raw_df)
        ), join_identifiers(dataset.key)
        flagged_df = mark_duplicates_by_window(
            _prioritize_rule_failures(partitioned_df, dataset),
            dataset.key,
            dataset.precedence,
            [FILE_ID],
        )
    else:
        flagged_df, key = (
            _flag_orphans_against_large_parents(raw_df, dataset, parents),
            "_key",
        )
    file_range_exprs = [
        f"{agg_sql} OVER (PARTITION BY {key}) AS {name}"
        for name, agg_sql in _FILE_RANGE_AGGS.items()
    ]
    return flagged_df.selectExpr(
        *map(quoted, raw_df.columns), REJECT_REASONS, *file_range_exprs
    )


def _flag_orphans_against_large_parents(
    raw_df: DataFrame, dataset: Dataset, parents: Parents
) -> DataFrame:
    """Flag duplicates, rule failures and orphans when a parent is too large to broadcast.

    Only the foreign keys of valid, deduplicated rows are joined to the parents. Orphans are aggregated
    to one row per `_key` and joined back, so the full rows keep their partitioning and avoid a second shuffle.
    """
    partitioned_df = repartition_by_key(
        check_parents(raw_df, {}).withColumn("_key", struct(*dataset.key)),
        ["_key"],
        estimate_partitions(raw_df),
    )
    flagged_df = mark_duplicates_by_window(
        _prioritize_rule_failures(partitioned_df, dataset),
        dataset.key,
        dataset.precedence,
        ["_key", FILE_ID],
    )
    foreign_keys_df = filter_valid(flagged_df).select(
        "_key", FILE_ID, *dict.fromkeys(fk.column for fk in parents)
    )
    reasons_by_file = map_from_entries(collect_list(struct(FILE_ID, REJECT_REASONS)))
    orphans_df = (
        rejected(check_parents(foreign_keys_df, parents))
        .groupBy("_key")
        .agg(reasons_by_file.alias("_orphaned"))
    )
    return mark_rejected(
        flagged_df.join(orphans_df, "_key", "left"), f"_orphaned[{FILE_ID}]"
    )


def _validate_skewed_rows(
    raw_df: DataFrame, dataset: Dataset, parents: Parents
) -> DataFrame:
    """Validate hot keys, checking only the row retained per key and file so duplicates are never shuffled.

    The broadcast has one row per hot key, and there are at most two hot keys per shuffle partition.
    """
    deduped_df, duplicates_df = split_duplicates(
        raw_df, dataset.key, dataset.precedence, [FILE_ID]
    )
    validated_df = materialize(
        _prioritize_rule_failures(check_parents(deduped_df, parents), dataset)
    )
    key = struct(*dataset.key).alias("_key")
    file_ranges_df = validated_df.groupBy(key).agg(
        *[expr(agg_sql).alias(name) for name, agg_sql in _FILE_RANGE_AGGS.items()]
    )
    return (
        validated_df.unionByName(duplicates_df)
        .select("*", key)
        .join(broadcast(file_ranges_df), "_key")
        .drop("_key")
    )


def _prioritize_rule_failures(fk_checked_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Set `reject_reasons` to the row's failed rules, if any, overriding foreign key violations."""
    return fk_checked_df.withColumn(
        REJECT_REASONS,
        expr(f"coalesce({failed_rules_sql(dataset.rules)}, {REJECT_REASONS})"),
    )


def apply_conversions(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply the dataset's column conversions, such as timestamp parsing, to raw rows."""
    return raw_df.withColumns(
        {name: expr(sql) for name, sql in dataset.conversions.items()}
    )


def accepted_rows(validated_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows with no reject reason, with conversions applied and `file_id` retained."""
    return apply_conversions(
        filter_valid(validated_df).drop(FIRST_FILE, LAST_FILE), dataset
    )


def current_rows(validated_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the accepted rows not superseded by a later file, in the curated table's schema."""
    return accepted_rows(validated_df.filter(f"{FILE_ID} = {LAST_FILE}"), dataset).drop(
        FILE_ID
    )
