"""Tests for write size, shuffle volume and rows per task during loads, using synthetic data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    spark_partition_id,
    substring_index,
)

from quayside import session
from quayside.jobs.backlog import RawFile, load_backlog, load_pending
from quayside.jobs.load import load_batch
from quayside.jobs.redrive import redrive_orphans
from quayside.jobs.sweep import sweep_raw_zone
from quayside.lakehouse import Lakehouse
from quayside.operators import joins, shuffles
from quayside.plans.screening import apply_conversions, validate_rows
from quayside.plans.shop import ORDER_ITEMS, ORDERS
from quayside.scratch import materialize
from quayside.sources import table as tables
from quayside.sources.csv_files import CsvFormat
from quayside.sources.table import Table
from tests.comparison import assert_rows
from tests.rows import column, get_executed_plan, make_df, local, order

NUM_ROWS = 20_000


@pytest.fixture
def items(spark):
    return spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id",
        "id div 5 AS order_id",
        "pmod(xxhash64(id div 5), 100000) AS user_id",
        "3 AS days_since_prior_order",
        "pmod(xxhash64(id), 50000) AS product_id",
        "int(id % 5 + 1) AS add_to_cart_order",
        "0 AS reordered",
        "replace(string(timestampadd(SECOND, id div 5, timestamp_ntz'2026-02-09')), ' ', 'T') AS order_timestamp",
        "'2026-02-09' AS date",
    )


@pytest.fixture
def shares(monkeypatch, tmp_path_factory):
    """Record the size of each Parquet write of all items, relative to the same rows written with Spark's defaults."""
    size_ratios = []
    original_write = DataFrameWriter.parquet

    def write_and_compare(writer, path):
        original_write(writer, path)
        if "reordered" in writer._df.columns and writer._df.count() >= NUM_ROWS:
            baseline_path = str(tmp_path_factory.mktemp("usual") / "rows")
            original_write(writer._df.write, baseline_path)
            size_ratios.append(stored_bytes(path) / stored_bytes(baseline_path))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_compare)
    return size_ratios


def stored_bytes(path):
    return sum(part.stat().st_size for part in local(path).rglob("part-*"))


def test_load_compresses_validation_results_table_and_journal(lake, items, shares):
    load_batch(lake.target(ORDER_ITEMS), items, "1")
    assert len(shares) == 3 and max(shares) < 0.7
    assert lake.curated(ORDER_ITEMS).count() == NUM_ROWS


def test_keys_over_count_limit_are_not_broadcast_regardless_of_file_size(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_BYTES", 0)
    monkeypatch.setattr(joins, "_MOST_BROADCAST_KEYS", 100)
    for num_keys, expected_join in [(100, "BroadcastHashJoin"), (101, "SortMergeJoin")]:
        target_df, keys_df = (
            spark.range(size).selectExpr("string(id) AS id")
            for size in (1_000, num_keys)
        )
        matched_df = joins.filter_by_keys(target_df, materialize(keys_df))
        assert set(re.findall(r"\w+Join", get_executed_plan(matched_df))) == {
            expected_join
        }
        assert sorted(map(int, column(matched_df, "id"))) == list(range(num_keys))


@pytest.mark.parametrize("small_bytes", [0, session.SMALL_BYTES])
def test_upsert_avoids_shuffle_join_on_existing_rows(
    spark, tmp_path, settings, monkeypatch, small_bytes
):
    table = Table(spark, str(tmp_path / "t"), ["day"])
    schema = "key long, day string, value string"
    unmatched_rows = [
        (1, "mon", "old"),
        (None, "mon", "old"),
        (None, "mon", "old"),
        (6, None, "old"),
    ]
    matched_rows = [
        (2, "mon", "old"),
        (3, "tue", "old"),
        (4, None, "old"),
        (5, "mon", "old"),
        (5, "mon", "twice"),
    ]
    new_rows = [
        (2, "mon", "new"),
        (3, None, "new"),
        (4, "wed", "new"),
        (7, "mon", "new"),
        (None, "mon", "new"),
    ]
    table.overwrite(make_df(spark, schema, unmatched_rows + matched_rows))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(session, "SMALL_BYTES", small_bytes)
    plans, original_write = [], table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda df, layout: plans.append(get_executed_plan(df))
        or original_write(df, layout),
    )
    changes = [*((*row, False) for row in new_rows), (5, None, None, True)]
    table.upsert(
        make_df(spark, f"{schema}, gone boolean", changes), ["key"], delete_flag="gone"
    )
    assert_rows(table.read(), unmatched_rows + new_rows)
    assert set(table.snapshot().folders) == {("mon",), ("wed",), (None,)}
    assert len(plans) == 1 and not re.search("SortMergeJoin|ShuffledHashJoin", plans[0])


def test_upsert_compacts_small_files_separately_from_bulk_of_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_BYTES", 50_000)
    table = Table(spark, str(tmp_path / "t"), ["day"])
    for key_range in [
        (0, NUM_ROWS),
        (NUM_ROWS, NUM_ROWS + 1),
        (NUM_ROWS + 1, NUM_ROWS + 2),
        (0, 1),
    ]:
        table.upsert(
            spark.range(*key_range).selectExpr(
                "id", "1 AS day", "xxhash64(id) AS value"
            ),
            ["id"],
        )
    assert sorted(
        column(table.read().groupBy("_metadata.file_path").count(), "count")
    ) == [3, NUM_ROWS - 1]


def test_upsert_sorts_partition_by_key(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), ["day"])
    for keys, expected in [([5, 1, 3], [1, 3, 5]), ([4, 3, 2], [1, 2, 3, 4, 5])]:
        table.upsert(
            make_df(spark, "key long, day int", [(key, 1) for key in keys]), ["key"]
        )
        assert column(table.read(), "key") == expected


def largest_group_size(df, group_col):
    return max(column(df.groupBy(group_col.alias("group")).count(), "count"))


@pytest.mark.parametrize("orphans", [400, 4_000])
def test_load_and_redrive_limit_rows_per_task_with_few_shuffle_partitions(
    lake, items, settings, monkeypatch, orphans
):
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 250)
    raw_df = materialize(items.filter("id < 4000").withColumn("file_id", lit(1)))
    assert (
        largest_group_size(validate_rows(raw_df, ORDER_ITEMS, {}), spark_partition_id())
        < 300
    )
    assert (
        largest_group_size(
            joins.filter_by_keys(raw_df, raw_df.select("id")), spark_partition_id()
        )
        < 300
    )

    load_batch(
        lake.target(ORDERS),
        make_df(lake.spark, ORDERS.schema, map(order, range(orphans // 5, 801))),
        "1",
    )
    load_batch(lake.target(ORDER_ITEMS), raw_df, "2")
    load_batch(
        lake.target(ORDERS),
        make_df(lake.spark, ORDERS.schema, map(order, range(orphans // 5))),
        "3",
    )
    outcomes_df = redrive_orphans(lake, ORDER_ITEMS)
    assert largest_group_size(outcomes_df, input_file_name()) < 300
    assert_rows(outcomes_df.groupBy("outcome").count(), [("merged", orphans)])
    assert sorted(column(lake.curated(ORDER_ITEMS), "id")) == list(range(4_000))


def test_large_rewrite_uses_more_tasks_than_single_scan(spark, tmp_path, monkeypatch):
    spark = spark.newSession()
    table = Table(spark, str(tmp_path / "t"), ["day"])
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "int(sqrt(id) / 20) AS day", "xxhash64(id) AS value"
    )
    table.upsert(df, ["id"])
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    monkeypatch.setattr(tables, "_LARGE_FILE_BYTES", 1)
    monkeypatch.setattr(tables, "_SCAN_TASK_BYTES", 1)
    table.upsert(df.filter("id % 100 = 0"), ["id"])
    assert_rows(table.read(), df.collect())
    task_prefix = substring_index("_metadata.file_name", "-", 2)
    assert largest_group_size(table.read(), task_prefix) < NUM_ROWS * 0.9


def test_backlog_load_compresses_validation_results_and_rejects(lake, items, shares):
    invalid_df = items.withColumns(
        {"reordered": lit(9), "file_id": lit(1).cast("long")}
    )
    load_backlog(lake, {ORDER_ITEMS: invalid_df}, "1")
    assert len(shares) == 2 and max(shares) < 0.7
    assert lake.rejected(ORDER_ITEMS).count() == NUM_ROWS


@pytest.mark.parametrize("csv", [CsvFormat(), CsvFormat(multiline=True)])
def test_parsed_csv_is_stored_compressed(spark, tmp_path, items, shares, csv):
    items.write.csv(str(tmp_path / "items"), header=True)
    assert_rows(
        csv.parse(spark, str(tmp_path / "items"), ORDER_ITEMS.schema), items.collect()
    )
    assert len(shares) == 1 and max(shares) < 0.7


def test_backlog_load_compresses_all_intermediate_and_final_writes(
    lake, tmp_path, items, shares
):
    items.write.csv(str(tmp_path / "items"), header=True)
    (report,) = load_pending(lake, [RawFile(ORDER_ITEMS, 1, str(tmp_path / "items"))])
    assert report.accepted_rows == NUM_ROWS
    assert len(shares) == 4 and max(shares) < 0.7


@pytest.mark.parametrize("csv", [CsvFormat(strict=True), CsvFormat(multiline=True)])
def test_export_is_compressed_and_round_trips(spark, tmp_path, items, csv):
    lake = Lakehouse.scratch(spark, csv=csv)
    (export_path,) = lake.zone.export(
        items.withColumn("file_id", lit(1)), "file_id"
    ).values()
    items.write.csv(str(tmp_path / "plain"))
    assert stored_bytes(export_path) < stored_bytes(str(tmp_path / "plain")) / 4
    lake.zone.land(export_path, "raw/order_items/a.csv")
    sweep_raw_zone(lake)
    assert_rows(
        lake.curated(ORDER_ITEMS), apply_conversions(items, ORDER_ITEMS).collect()
    )


def test_large_integer_key_set_uses_bitmap_filter_without_shuffle(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(session, "SMALL_BYTES", 0)
    matching_ids = [-(2**63), -65, -64, -1, *range(0, 2 * NUM_ROWS, 2), 2**63 - 1]
    non_matching_ids = [None, 1 - 2**63, -63, -2, 1, 63, 65, 2**63 - 2]
    keys_df = materialize(make_df(spark, "id long", zip([None, 0, *matching_ids])))
    matched_df = joins.filter_by_keys(
        make_df(spark, "id long", zip(matching_ids + non_matching_ids)), keys_df
    )
    assert sorted(column(matched_df, "id")) == matching_ids
    assert "Exchange hashpartitioning" not in get_executed_plan(matched_df)


def test_existing_keys_in_large_table_are_not_counted_as_inserts(
    lake, items, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_BYTES", 0)
    monkeypatch.setattr(joins, "_MOST_BROADCAST_KEYS", 100)
    load_batch(lake.target(ORDER_ITEMS), items.filter("id % 4 = 0"), "stored")
    for file_id, export_path in lake.zone.export(
        items.withColumn("file_id", col("id") % 2 * -1), "file_id"
    ).items():
        lake.zone.land(export_path, f"raw/order_items/{file_id}.csv")
    assert [report.table_rows for report in sweep_raw_zone(lake)] == [
        NUM_ROWS * 3 // 4,
        NUM_ROWS,
    ]
