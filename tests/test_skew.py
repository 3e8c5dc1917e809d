"""Tests for skew handling: the hot-key path must return the same results and distribute rows across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rand, spark_partition_id

from quayside.operators import skew
from quayside.operators.dedupe import mark_duplicates
from quayside.operators.joins import lookup_join
from quayside.operators.rules import REJECT_REASONS
from quayside.plans.screening import validate_rows
from quayside.plans.shop import ORDERS, PRODUCTS, SHOP_DATASETS
from quayside.queries import get_all_queries, get_expected_sql
from quayside.sources import uploads
from quayside.sources.inputs import UPLOAD_SCHEMA
from tests.comparison import assert_matches_sql, assert_rows
from tests.rows import column, to_csv_text, get_executed_plan, make_df, product

NUM_ROWS = 600_000


def largest_task_share(df, among="true"):
    sizes = column(
        df.groupBy(spark_partition_id()).agg(expr(f"count_if({among}) AS size")), "size"
    )
    return max(sizes) / sum(sizes)


@pytest.fixture
def flooded_orders(spark):
    """Return skewed orders in which a third of the rows are duplicates of one order."""
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "1 AS order_num",
        "if(id % 3 = 0, 0, id) AS order_id",
        "7L AS user_id",
        "'2026-02-09T18:04:51' AS order_timestamp",
        "20d AS total_amount",
        "'2026-02-09' AS date",
        "1L AS file_id",
    )


def test_only_keys_above_threshold_are_hot(spark):
    df = spark.range(0, 2_000_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, if(id % 30 = 1, 1, id)) AS key"
    )
    regular_df, hot_df = skew.split_off_hot_keys(df, ["key"])
    assert_rows(hot_df.groupBy("key").count(), [(None, 666_667)])
    assert regular_df.count() == 1_333_333
    assert skew.split_off_hot_keys(spark.range(2_000_000), ["id"])[1] is None


def test_hot_key_duplicates_are_all_flagged_without_partition_skew(
    spark, flooded_orders
):
    for flagged_df in (
        validate_rows(flooded_orders, ORDERS, {}),
        mark_duplicates(flooded_orders, ORDERS.key),
    ):
        expected_counts = [
            (None, 2 * NUM_ROWS // 3 + 1),
            ("duplicate:order_id", NUM_ROWS // 3 - 1),
        ]
        assert_rows(flagged_df.groupBy(REJECT_REASONS).count(), expected_counts)
        assert largest_task_share(flagged_df, among="order_id = 0") < 1.6 / min(
            spark.sparkContext.defaultParallelism, 8
        )


@pytest.mark.parametrize(
    "name",
    [
        "classify_order_items",
        "dedupe_orders_latest",
        "quarantine_products",
        "unresolved_order_rejects",
    ],
)
def test_results_are_unchanged_with_low_hot_key_threshold(
    spark, monkeypatch, settings, odd_tables, name
):
    settings({"spark.sql.shuffle.partitions": "40"})
    monkeypatch.setattr(skew, "is_small", lambda df: False)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    assert (
        skew.split_off_hot_keys(
            spark.read.parquet(f"{odd_tables}/raw_orders.parquet"), ORDERS.key
        )[1]
        is not None
    )
    assert_matches_sql(
        get_all_queries()[name](spark, odd_tables), get_expected_sql(name), odd_tables
    )


@pytest.mark.parametrize(
    "name",
    ["check_item_references", "department_daily_demand", "order_consistency_audit"],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(
    spark, settings, odd_tables, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        get_all_queries()[name](spark, odd_tables), get_expected_sql(name), odd_tables
    )


def test_lookup_join_splits_skewed_partitions_between_aggregations_on_join_key(
    flooded_orders, settings
):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    weights_df = flooded_orders.select("order_id", rand(1).alias("weight"))
    joined_df = lookup_join(
        weights_df, flooded_orders.groupBy("order_id").count(), "order_id"
    )
    totals_df = joined_df.groupBy("order_id").agg(expr("sum(weight * count) AS total"))
    assert "skew=true" in get_executed_plan(totals_df.agg(F.max("total")))


def test_large_upload_is_parsed_in_parallel(spark):
    text = to_csv_text(PRODUCTS, [product(key) for key in range(100_000)])
    upload_df = make_df(
        spark, UPLOAD_SCHEMA, [(1, "raw/products/a.csv", None, f"\n{text}short")]
    )
    parsed_df = uploads.read_uploads(upload_df, PRODUCTS)
    assert_rows(
        parsed_df.selectExpr("count(*)", "count(DISTINCT product_id)"),
        [(100_001, 100_000)],
    )
    assert largest_task_share(parsed_df) < 3 / spark.sparkContext.defaultParallelism
    assert_rows(
        uploads.find_malformed_lines(upload_df, SHOP_DATASETS).select(
            "line_no", "line"
        ),
        [(100_003, "short")],
    )
