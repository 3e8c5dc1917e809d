import re

import pytest

from quayside.sources import catalog
from quayside.sources.table import Table
from tests.comparison import assert_rows
from tests.rows import column, get_executed_plan, make_df


def upsert_rows(table, *rows):
    table.upsert(make_df(table.spark, "key long, day string", rows), ["key"])


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_upsert_is_visible_to_sql_only_after_catalog_refresh(
    spark, lake, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path / "it's a table"), partition_by)
    upsert_rows(table, (1, "mon"), (2, "tue"))
    lake.catalog.refresh("things", table)
    upsert_rows(table, (1, "wed"), (3, "tue"))
    assert_rows(lake.catalog.sql("SELECT * FROM things"), [(1, "mon"), (2, "tue")])
    for _ in range(2):
        lake.catalog.refresh("things", table)
        assert_rows(
            lake.catalog.sql("SELECT * FROM things"),
            [(1, "wed"), (2, "tue"), (3, "tue")],
        )


def test_refresh_adds_and_drops_partitions_without_deleting_data(lake, monkeypatch):
    monkeypatch.setattr(catalog, "GRACE_VERSIONS", 0)
    table = lake.derived("things", ["day"])
    upsert_rows(table, (1, "mon"), (2, None))
    lake.catalog.refresh("things", table)
    assert_rows(lake.catalog.sql("SELECT * FROM things"), [(1, "mon"), (2, None)])
    upsert_rows(table, (1, "tue"), (2, "tue"))
    lake.catalog.refresh("things", table)
    registered_partitions = column(
        lake.catalog.sql("SHOW PARTITIONS things_folders"), "partition"
    )
    assert [name.partition("/")[0] for name in registered_partitions] == ["day=tue"]
    assert_rows(lake.catalog.partition_counts("things", ["day"]), [("day=tue", 2)])
    assert_rows(table.snapshot(1).read(), [(1, "mon"), (2, None)])


def test_queries_see_consistent_snapshot_during_refresh(spark, lake, monkeypatch):
    monkeypatch.setattr(catalog, "GRACE_VERSIONS", 0)
    table = lake.derived("things", ["day"])
    original_sql = spark.sql
    observed = []
    upsert_rows(table, (1, "mon"), (2, "mon"), (3, "tue"))
    lake.catalog.refresh("things", table)
    upsert_rows(table, (1, "wed"), (3, "mon"), (4, "wed"))

    def execute_and_capture_rows(statement):
        result_df = original_sql(statement)
        observed.append(
            sorted(
                original_sql(
                    f"SELECT * FROM {lake.catalog.qualified('things')}"
                ).collect()
            )
        )
        return result_df

    monkeypatch.setattr(spark, "sql", execute_and_capture_rows)
    lake.catalog.refresh("things", table)
    old_rows, new_rows = (
        sorted(table.snapshot(version).read().collect()) for version in (1, 2)
    )
    assert observed == [old_rows, old_rows, new_rows, new_rows, new_rows]


def test_query_planned_before_refresh_keeps_its_snapshot_and_prunes_partitions(
    lake, settings
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    table = lake.derived("things", ["day"])
    upsert_rows(table, (1, "mon"), (2, "tue"))
    lake.catalog.refresh("things", table)
    monday_df = lake.catalog.sql("SELECT key FROM things WHERE day = 'mon'")
    upsert_rows(table, (1, "tue"))
    lake.catalog.refresh("things", table)
    assert column(monday_df, "key") == [1]
    assert re.search(
        r"FileIndex\(1 paths\).*PartitionFilters: \[.*= mon",
        get_executed_plan(monday_df),
    )


def test_row_count_is_null_for_missing_table(lake):
    lake.refresh_catalog()
    assert_rows(lake.catalog.row_count("orders"), [(None,)])


def test_refresh_does_not_overwrite_entry_for_another_location(lake):
    first_table = lake.derived("first")
    second_table = lake.derived("second")
    upsert_rows(first_table, (1, "mon"))
    upsert_rows(second_table, (2, "tue"))
    lake.catalog.refresh("things", first_table)
    with pytest.raises(ValueError, match="registered for something other"):
        lake.catalog.refresh("things", second_table)
    assert_rows(lake.catalog.sql("SELECT * FROM things"), [(1, "mon")])


def test_sql_binds_parameters_and_preserves_current_database(spark, lake):
    assert_rows(lake.catalog.sql("SELECT :text", {"text": "it's"}), [("it's",)])
    assert spark.catalog.currentDatabase() == "default"
