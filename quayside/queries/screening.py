"""Queries that run individual load steps: row validation, deduplication and foreign key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quayside.functions.parsing import strict_timestamp
from quayside.lakehouse import Lakehouse, LoadTarget
from quayside.operators.dedupe import (
    deduplicate_with_counts,
    deduplicate_non_null_keys,
    mark_duplicates,
)
from quayside.operators.foreign_keys import check_parents
from quayside.operators.joins import union_all
from quayside.operators.rules import (
    REJECT_REASONS,
    check_rules,
    all_rules_pass_sql,
    rejected,
)
from quayside.plans.dataset import Dataset
from quayside.plans.history import RawHistory
from quayside.plans.screening import FILE_ID, apply_conversions
from quayside.plans.shop import (
    ITEM_ORDER_FK,
    ITEM_PRODUCT_FK,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from quayside.scratch import materialize, create_scratch_dir
from quayside.session import run_concurrently
from quayside.sources.quarantine import Quarantine, get_rejects_with_batch_id


def _get_valid_rows(history: RawHistory, dataset: Dataset) -> DataFrame:
    return history.raw(dataset).filter(all_rules_pass_sql(dataset.rules))


def _load_parent_tables(history: RawHistory) -> Lakehouse:
    lake = Lakehouse.scratch(history.spark)
    run_concurrently(
        lake.spark,
        lambda parent: lake.table(parent).overwrite(history.curated(parent)),
        [ORDERS, PRODUCTS],
    )
    return lake


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw product row with the names of its failed rules."""
    return check_rules(RawHistory(spark, data_dir).raw(PRODUCTS), PRODUCTS.rules)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw order row with the names of its failed rules."""
    return check_rules(RawHistory(spark, data_dir).raw(ORDERS), ORDERS.rules)


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw item row with the names of its failed rules; foreign keys aren't checked."""
    return check_rules(RawHistory(spark, data_dir).raw(ORDER_ITEMS), ORDER_ITEMS.rules)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp and date of every valid raw order row, including duplicates."""
    return apply_conversions(
        _get_valid_rows(RawHistory(spark, data_dir), ORDERS), ORDERS
    )


def dedupe_orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw order row, marking all but the latest per order and file as duplicates."""
    return mark_duplicates(
        RawHistory(spark, data_dir).raw(ORDERS),
        ORDERS.key,
        ORDERS.precedence,
        [FILE_ID],
    )


def dedupe_products_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and file, with the row count before deduplication."""
    raw_df = (
        RawHistory(spark, data_dir).raw(PRODUCTS).select(FILE_ID, *PRODUCTS.columns)
    )
    return deduplicate_with_counts(raw_df, PRODUCTS.key, within=[FILE_ID])


def dedupe_items_parsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items within each file by parsed timestamp.

    Unlike in the standard load, unparseable timestamps rank last and null IDs aren't treated as duplicates.
    """
    raw_df = (
        RawHistory(spark, data_dir)
        .raw(ORDER_ITEMS)
        .withColumn("time", expr(strict_timestamp("order_timestamp")))
    )
    return deduplicate_non_null_keys(raw_df, ORDER_ITEMS.key, ["time"], [FILE_ID]).drop(
        "time"
    )


def dedupe_composite_key(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Return the latest line per order and product in each item file, and quarantine the duplicates."""
    raw_df = RawHistory(spark, data_dir).raw(ORDER_ITEMS)
    dedupe_kwargs = {
        "key": ["order_id", "product_id"],
        "precedence": ["order_timestamp", "id", "add_to_cart_order"],
    }
    duplicates_df = get_rejects_with_batch_id(
        mark_duplicates(raw_df, **dedupe_kwargs, within=[FILE_ID])
    )
    Quarantine(spark, quarantine_path or create_scratch_dir(spark)).append(
        ORDER_ITEMS, duplicates_df
    )
    items_df = raw_df.select(
        FILE_ID, "order_id", "product_id", "id", "add_to_cart_order", "order_timestamp"
    )
    return deduplicate_with_counts(items_df, **dedupe_kwargs, within=[FILE_ID])


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored parent keys that items may reference, so a source system can validate its export."""
    tables = (
        _load_parent_tables(RawHistory(spark, data_dir))
        .target(ORDER_ITEMS)
        .parent_tables
    )
    return union_all(
        tables[fk.parent]
        .keys(fk.parent_column)
        .select(lit(fk.parent), "*")
        .toDF("parent", "key")
        for fk in ORDER_ITEMS.parents
    )


def check_item_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid item rows whose order or product is still missing after all files are loaded."""
    history = RawHistory(spark, data_dir)
    valid_df = _get_valid_rows(history, ORDER_ITEMS).select(
        FILE_ID, "id", "order_id", "product_id"
    )
    return rejected(check_parents(valid_df, history.final_parents(ORDER_ITEMS)))


def check_references_missing_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key check outcomes for valid item rows when both, one or neither of the parent tables exist."""
    history = RawHistory(spark, data_dir)
    populated_lake = _load_parent_tables(history)
    empty_lake = Lakehouse.scratch(spark)
    valid_df = materialize(
        _get_valid_rows(history, ORDER_ITEMS).select("order_id", "product_id")
    )

    def count_outcomes(
        scenario: str, orders_lake: Lakehouse, products_lake: Lakehouse
    ) -> DataFrame:
        tables = {
            ORDERS.name: orders_lake.table(ORDERS),
            PRODUCTS.name: products_lake.table(PRODUCTS),
        }
        target = LoadTarget(
            ORDER_ITEMS,
            empty_lake.table(ORDER_ITEMS),
            empty_lake.quarantine(ORDER_ITEMS),
            tables,
        )
        return check_parents(valid_df, target.stored_parents(valid_df)).selectExpr(
            f"'{scenario}' AS parents",
            f"count_if({REJECT_REASONS} = '{ITEM_ORDER_FK.reason}') AS unknown_order_rows",
            f"count_if({REJECT_REASONS} = '{ITEM_PRODUCT_FK.reason}') AS unknown_product_rows",
            f"count_if({REJECT_REASONS} IS NULL) AS passed_rows",
        )

    return union_all(
        [
            count_outcomes("both", populated_lake, populated_lake),
            count_outcomes("orders_only", populated_lake, empty_lake),
            count_outcomes("products_only", empty_lake, populated_lake),
            count_outcomes("neither", empty_lake, empty_lake),
        ]
    )
