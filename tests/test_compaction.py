import pytest

from quayside.jobs.compaction import compact, get_partition_file_stats
from quayside.queries.uploads import compact_curated_tables
from quayside.session import run_concurrently
from tests.comparison import assert_rows, fetch_expected_rows
from tests.rows import column

EXPECTED_PARTITIONS_SQL = """-- source: uploads
SELECT 'products', 'all', count(*), min(product_id), max(product_id) FROM curated_products HAVING count(*) > 0
UNION ALL SELECT 'orders', 'date=' || date, count(*), min(order_id), max(order_id) FROM curated_orders GROUP BY date
UNION ALL SELECT 'order_items', 'date=' || date, count(*), min(id), max(id) FROM curated_items GROUP BY date"""


def populate_table(table, day_exprs):
    for load_index, day_expr in enumerate(day_exprs):
        ids_df = table.spark.range(
            100 * load_index, 100 * load_index + 100, numPartitions=1
        )
        table.upsert(
            ids_df.selectExpr("id", f"string({day_expr}) AS day"),
            ["id"],
            load_id=str(load_index),
        )


def test_merges_small_files_and_skips_compacted_partitions(lake):
    table = lake.derived("things", ["day"])
    populate_table(table, ["NULL", "NULL", "1"])
    original_snapshot = table.snapshot()
    assert [compact(table), compact(table)] == [1, 0]
    assert table.snapshot().changed_since(original_snapshot) == {(None,)}
    assert column(get_partition_file_stats(table.snapshot()), "files") == [1, 1]
    assert_rows(table.read(), original_snapshot.read().collect())
    assert table.snapshot_before("2").version == 2


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_splits_large_partition_by_target_file_size(lake, partition_by):
    table = lake.derived("things", partition_by)
    populate_table(table, ["1"] * 3)
    compact(
        table, target_bytes=get_partition_file_stats(table.snapshot()).first().bytes - 1
    )
    assert (
        column(get_partition_file_stats(table.snapshot()), "files"),
        table.read().distinct().count(),
    ) == ([2], 300)


def test_compacted_incremental_loads_match_full_load(
    spark, small_tables, odd_tables, empty_tables
):
    def compact_and_verify(tables):
        result_df = compact_curated_tables(spark, tables)
        assert_rows(
            result_df.select(result_df.columns[:5]),
            fetch_expected_rows(EXPECTED_PARTITIONS_SQL, tables),
        )
        return [(row.files_before, row.files_after) for row in result_df.collect()]

    files_before, files_after = zip(
        *sum(
            run_concurrently(
                spark, compact_and_verify, [small_tables, odd_tables, empty_tables]
            ),
            [],
        )
    )
    assert (min(files_before), set(files_after)) == (1, {1})
    assert max(files_before) >= 3
