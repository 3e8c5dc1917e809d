"""Check the scans and shuffles in physical query plans."""

import re
from datetime import date

from pyspark.sql import DataFrameWriter

from quayside import session
from quayside.jobs.load import load_batch, load_file
from quayside.operators import skew
from quayside.operators.joins import prefilter_if_large
from quayside.plans.history import RawHistory
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.queries.arrivals import route_storage_events
from quayside.queries.catalog import orders_date_range
from quayside.queries.quality import approx_hot_keys
from quayside.queries.screening import validate_order_items
from tests.comparison import assert_rows
from tests.rows import (
    column,
    to_csv_text,
    land_file,
    get_executed_plan,
    make_df,
    item,
    order,
    product,
)


def get_final_plan(df):
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def find_shuffles(plan):
    return re.findall(r"(?<![a-z])Exchange (\w+\(\w+|SinglePartition)", plan)


def test_row_validation_uses_no_shuffle_or_python_udf(spark, small_tables):
    plan = get_final_plan(validate_order_items(spark, small_tables))
    assert find_shuffles(plan) == []
    assert "Python" not in plan


def test_validation_scans_and_shuffles_items_once(spark, small_tables):
    plan = get_final_plan(RawHistory(spark, small_tables).curated(ORDER_ITEMS))
    assert find_shuffles(plan) == ["hashpartitioning(id"]
    assert plan.count("FileScan parquet [id#") == 1
    assert plan.count("Sort [") == 1


def test_full_item_rows_are_shuffled_once_with_large_parent_tables(
    spark, settings, odd_tables
):
    expected = RawHistory(spark, odd_tables).screened(ORDER_ITEMS).collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    validated_df = RawHistory(spark, odd_tables).screened(ORDER_ITEMS)
    assert_rows(validated_df, expected)
    plan = get_final_plan(validated_df)
    assert plan.count("FileScan parquet [id#") == 1
    assert re.search(r"ReusedExchange \[id#.*days_since_prior_order", plan)


def test_file_is_scanned_once_with_large_parent_tables_and_hot_key(
    spark, lake, settings, monkeypatch
):
    load_batch(
        lake.target(ORDERS),
        make_df(spark, ORDERS.schema, map(order, range(2_000))),
        "orders",
    )
    load_batch(
        lake.target(PRODUCTS),
        make_df(spark, PRODUCTS.schema, map(product, range(2_000))),
        "products",
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(session, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    rows = [item(1), item(2, order_id=-1), item(3, product_id=-1), *[item(None)] * 50]
    path = land_file(lake, "items.csv", to_csv_text(ORDER_ITEMS, rows))
    original_write = DataFrameWriter.parquet

    def write_and_truncate_source(writer, *args):
        """Write Parquet, then truncate the source file so any later scan finds it empty."""
        original_write(writer, *args)
        path.write_text("")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_truncate_source)
    target = lake.target(ORDER_ITEMS)
    output_paths = {
        "table_path": target.table.path,
        "quarantine_path": target.quarantine.table.path,
    }
    parent_paths = {name: table.path for name, table in target.parent_tables.items()}
    load_file(
        spark,
        ORDER_ITEMS,
        str(path),
        batch_id="items",
        parent_paths=parent_paths,
        **output_paths,
    )
    counts_df = lake.rejected(ORDER_ITEMS).groupBy("reject_reasons").count()
    assert_rows(
        counts_df,
        [
            ("duplicate:id", 49),
            ("null_id", 1),
            ("unknown_order_id", 1),
            ("unknown_product_id", 1),
        ],
    )
    assert column(lake.curated(ORDER_ITEMS), "id") == [1]


def test_date_range_filter_prunes_partitions(spark, small_tables):
    week_df = orders_date_range(spark, small_tables)
    assert re.search(
        r"PartitionFilters: \[.*>= 2026-02-02.*<= 2026-02-08", get_final_plan(week_df)
    )
    scan = week_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 7 < len(week_df.inputFiles())


def test_small_batch_reads_only_matching_key_range_of_large_table(
    spark, lake, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    orders_df = spark.range(3_000_000).selectExpr(
        "1 AS order_num",
        "id * 2 AS order_id",
        "xxhash64(id) AS user_id",
        "timestamp_ntz'2026-01-01 10:00:00' AS order_timestamp",
        "5d AS total_amount",
        "date_add(date'2026-01-01', int(id / 1e6)) AS date",
    )
    lake.table(ORDERS).overwrite(orders_df)

    pruned_df = prefilter_if_large(
        lake.curated(ORDERS),
        make_df(spark, "order_id long", [(10,), (10,), (15,), (None,)]),
    )
    assert (
        "GreaterThanOrEqual(order_id,10), LessThanOrEqual(order_id,15)"
        in get_final_plan(pruned_df)
    )
    assert column(pruned_df, "order_id") == [10]

    items_df = make_df(
        spark,
        ORDER_ITEMS.schema,
        [item(key, order_id=key) for key in (10, 11, 5_999_998)],
    )
    load_batch(lake.target(ORDER_ITEMS), items_df, "items")
    assert_rows(
        lake.rejected(ORDER_ITEMS).select("id", "reject_reasons"),
        [(11, "unknown_order_id")],
    )

    load_batch(
        lake.target(ORDERS),
        make_df(spark, ORDERS.schema, [order(10, "2026-02-09")]),
        "move",
    )
    table = lake.table(ORDERS)
    assert table.snapshot().changed_since(table.snapshot(1)) == {
        ("2026-01-01",),
        ("2026-02-09",),
    }
    assert column(lake.curated(ORDERS).filter("order_id = 10"), "date") == [
        date(2026, 2, 9)
    ]
    assert lake.curated(ORDERS).count() == 3_000_000


def test_filters_and_projections_are_pushed_down(spark, settings, small_tables):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "EqualTo(bucket_name,shop-landing)" in get_final_plan(
        route_storage_events(spark, small_tables)
    )
    read_schema = (
        "ReadSchema: struct<id:bigint,order_id:bigint,user_id:bigint,product_id:bigint>"
    )
    assert read_schema in get_final_plan(approx_hot_keys(spark, small_tables))
