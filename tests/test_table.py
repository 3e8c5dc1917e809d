import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from quayside.operators.upsert import is_unchanged, upsert, with_previous
from quayside.scratch import create_scratch_dir
from quayside.sources import table as tables
from quayside.sources.table import Table, WriteConflictError
from tests.comparison import assert_rows
from tests.rows import column, make_df, local

SCHEMA = "key long, day string, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table [1]"), partition_by=["day"])


def upsert_rows(table, *rows, **options):
    table.upsert(make_df(table.spark, SCHEMA, rows), ["key"], **options)


@pytest.mark.parametrize("partition_by", [[], ["day"], ["value", "day"]])
def test_upsert_creates_table_then_updates_and_inserts(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path / "t"), partition_by)
    upsert_rows(table, (1, "mon", "a"), (2, "mon", "b"))
    upsert_rows(table, (1, "mon", None), (3, "tue", "c"))
    assert_rows(table.read(), [(1, "mon", None), (2, "mon", "b"), (3, "tue", "c")])


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_empty_upsert_does_not_create_table(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path / "t"), partition_by)
    upsert_rows(table)
    assert not table.exists()
    assert table.keys("key") is None
    assert table.read(if_missing=SCHEMA).count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_empty_upsert_does_not_create_new_version(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path / "t"), partition_by)
    upsert_rows(table, (1, "mon", "a"))
    upsert_rows(table)
    assert table.versions() == [1]


def test_keys_are_distinct(table):
    upsert_rows(table, (1, "mon", "a"), (2, "mon", "a"), (3, "tue", "b"))
    assert_rows(table.keys("value"), [("a",), ("b",)])


def test_partition_change_removes_old_row_and_empty_partition(table):
    upsert_rows(table, (1, "mon", "a"), (2, "tue", "b"))
    upsert_rows(table, (1, "wed", "a"))
    assert_rows(table.read(), [(1, "wed", "a"), (2, "tue", "b")])
    assert set(table.snapshot().folders) == {("tue",), ("wed",)}


def test_untouched_partitions_are_not_rewritten(table):
    upsert_rows(table, (1, "mon", "a"), (2, "tue", "b"), (3, "wed", "c"))
    upsert_rows(table, (1, "mon", "x"), (3, "thu", "c"))
    assert table.snapshot().changed_since(table.snapshot(1)) == {
        ("mon",),
        ("wed",),
        ("thu",),
    }


def test_large_files_are_rewritten_in_place_and_small_ones_are_compacted(
    table, monkeypatch
):
    upsert_rows(table, (1, "mon", "a"), (2, "mon", "b"), (3, "tue", "c"))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_LARGE_FILE_BYTES", 1)
        upsert_rows(table, (1, "mon", "x"), (3, "mon", "c"))
    assert_rows(table.read(), [(1, "mon", "x"), (2, "mon", "b"), (3, "mon", "c")])
    assert len(table.read().inputFiles()) == 2
    upsert_rows(table, (2, "mon", "d"))
    assert len(table.read().inputFiles()) == 1


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_single_insert_writes_only_new_row(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path / "t"), partition_by)
    upsert_rows(table, *[(key, "mon", "old") for key in range(100)])
    existing_files = set(table.read().inputFiles())
    upsert_rows(table, (100, "mon", "new"))
    assert existing_files < set(table.read().inputFiles())
    assert column(
        spark.read.parquet(*set(table.read().inputFiles()) - existing_files), "key"
    ) == [100]


def test_only_partitions_with_removed_rows_are_rewritten(table):
    upsert_rows(table, (1, "mon", "a"), (2, "mon", "b"), (3, "tue", "c"))
    upsert_rows(table, (1, "tue", "a"))
    reused_locations = set(table.snapshot(1).locations()) & set(
        table.snapshot().locations()
    )
    assert reused_locations == set(table.snapshot(1).locations([("tue",)]))
    assert_rows(table.read(), [(1, "tue", "a"), (2, "mon", "b"), (3, "tue", "c")])


def test_upsert_rejects_duplicate_source_keys(table):
    for existing_rows in ([], [(1, "mon", "a")]):
        upsert_rows(table, *existing_rows)
        with pytest.raises(ValueError, match="2 rows have the key {'key': 5}"):
            upsert_rows(
                table,
                (5, "mon", "x"),
                (5, "tue", "y"),
                (None, "mon", "z"),
                (None, "mon", "z"),
            )
        assert_rows(table.read(if_missing=SCHEMA), existing_rows)


def test_partition_values_support_nulls_and_special_characters(table):
    days = [None, "a/b", "50%", "k=v", "it's [1]*", "é ", "007"]
    upsert_rows(
        table, *[(key, day, "old") for key, day in enumerate(days)], (99, None, "stays")
    )
    moved_rows = [(key, day, "new") for key, day in enumerate(days[1:])]
    upsert_rows(table, *moved_rows)
    assert_rows(table.read(), [*moved_rows, (6, "007", "old"), (99, None, "stays")])


def test_composite_key_containing_null_never_matches(spark, table):
    df = make_df(spark, SCHEMA, [(1, "mon", None), (1, "mon", "a")])
    for _ in range(2):
        table.upsert(df, ["key", "value"])
    assert_rows(table.read(), [(1, "mon", None), (1, "mon", None), (1, "mon", "a")])


def test_delete_flag_removes_matching_rows(spark, table):
    upsert_rows(table, (1, "mon", "a"), (2, "tue", "b"))
    changes_df = make_df(
        spark,
        f"{SCHEMA}, gone boolean",
        [(1, None, None, True), (3, "tue", "c", False)],
    )
    table.upsert(changes_df, ["key"], delete_flag="gone")
    assert_rows(table.read(), [(2, "tue", "b"), (3, "tue", "c")])


def test_upsert_rejects_schema_mismatch(spark, table):
    upsert_rows(table, (1, "mon", "a"))
    with pytest.raises(ValueError, match="holds"):
        table.upsert(
            make_df(spark, "key long, day string, value int", [(1, "mon", 1)]), ["key"]
        )


def test_reads_have_snapshot_isolation(table):
    upsert_rows(table, (1, "mon", "a"))
    snapshot_df = table.read()
    upsert_rows(table, (1, "tue", "b"))
    assert_rows(snapshot_df, [(1, "mon", "a")])


def test_failed_write_leaves_table_unchanged(spark, table):
    upsert_rows(table, (1, "mon", "a"))
    failing_df = spark.range(3).selectExpr(
        "id AS key", "'mon' AS day", "string(assert_true(id < 2)) AS value"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert_rows(table.read(), [(1, "mon", "a")])


def test_write_from_stale_snapshot_raises_conflict(spark, table, monkeypatch):
    upsert_rows(table, (1, "mon", "a"))
    stale_snapshot = table.snapshot()
    upsert_rows(Table(spark, table.path), (2, "mon", "b"))
    with monkeypatch.context() as patch, pytest.raises(WriteConflictError):
        patch.setattr(table, "snapshot", lambda: stale_snapshot)
        upsert_rows(table, (3, "mon", "c"))
    assert_rows(table.read(), [(1, "mon", "a"), (2, "mon", "b")])


def test_snapshot_before_returns_version_preceding_first_load_attempt(table):
    upsert_rows(table, (1, "mon", "a"), load_id="first")
    assert table.snapshot_before("first") is None
    for _ in range(2):
        upsert_rows(table, (2, "mon", "b"), load_id="second")
    assert table.snapshot_before("second").version == 1
    assert table.snapshot_before("third").version == 3


def test_unused_folders_are_listed_but_not_removed(table):
    upsert_rows(table, (1, "mon", "a"), (2, "tue", "b"))
    upsert_rows(table, (1, "mon", "c"))
    assert table.unused_folders(keep_versions=2) == []
    (unused_folder,) = table.unused_folders(keep_versions=1)
    assert [unused_folder] == table.snapshot(1).locations([("mon",)])
    assert local(unused_folder).exists()


def test_dataframes_can_be_upserted_without_a_table(spark):
    target_df = make_df(spark, "key int, value string", [(1, "a"), (2, "b")])
    source_df = make_df(spark, "value string, key int", [("x", 1), ("c", 3)])
    assert_rows(upsert(target_df, source_df, ["key"]), [(1, "x"), (2, "b"), (3, "c")])


def test_changes_are_detected_against_previous_row_version(spark):
    versions_df = make_df(
        spark,
        "key int, value double, file int",
        [(1, None, 1), (1, None, 2), (1, 5.0, 3)],
    )
    changes_df = with_previous(versions_df, ["key"], "file")
    flags_df = changes_df.select(
        "file", changes_df.previous.isNull(), is_unchanged(changes_df)
    )
    assert_rows(flags_df, [(1, True, False), (2, False, True), (3, False, False)])


BATCHES = st.lists(
    st.dictionaries(st.integers(0, 5), st.sampled_from(["mon", "tue", None])),
    min_size=2,
    max_size=3,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(batches=BATCHES)
def test_upserts_match_dict_reference_model(spark, batches):
    table = Table(spark, create_scratch_dir(spark), ["day"])
    model = {}
    for batch_number, batch in enumerate(batches):
        rows = {key: (key, day, str(batch_number)) for key, day in batch.items()}
        upsert_rows(table, *rows.values())
        model |= rows
    assert_rows(table.read(if_missing=SCHEMA), model.values())
