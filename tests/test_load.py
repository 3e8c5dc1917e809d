from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.jobs.backlog import RawFile, load_backlog, load_pending
from quayside.jobs.load import LoadFailed, load_batch, load_file
from quayside.jobs.rebuild import backfill, rebuild_curated
from quayside.lakehouse import Lakehouse
from quayside.plans.dataset import Dataset
from quayside.plans.history import RawHistory
from quayside.plans.screening import raw_schema
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_DATASETS
from quayside.queries import get_expected_sql
from quayside.session import run_concurrently
from quayside.sources.run_log import LoadReport, RunLog
from quayside.sources.table import Table
from tests.comparison import assert_matches_sql, assert_rows
from tests.failures import Stopped, stopping
from tests.rows import (
    column,
    to_csv_text,
    land_file,
    make_df,
    item,
    local,
    order,
    product,
)


def load(lake, dataset, batch_id, *rows):
    return load_file(
        lake.spark,
        dataset,
        str(land_file(lake, f"inbox/{batch_id}.csv", to_csv_text(dataset, rows))),
        batch_id=batch_id,
        table_path=lake.table(dataset).path,
        quarantine_path=lake.quarantine(dataset).table.path,
        parent_paths={
            "orders": lake.table(ORDERS).path,
            "products": lake.table(PRODUCTS).path,
        },
    )


def make_raw_file(lake, dataset, file_id, *rows):
    return RawFile(
        dataset,
        file_id,
        str(land_file(lake, f"inbox/{file_id}.csv", to_csv_text(dataset, rows))),
    )


def test_load_quarantines_invalid_orders_with_reasons_and_stores_valid_order(lake):
    expected_rejects = {
        order(1, time="2026-02-09T10:00:00"): "duplicate:order_id",
        order(None): "null_order_id",
        order(3, time="soon"): "invalid_order_timestamp",
        order(4, amount=-5.0): "negative_total_amount",
        order(5, user_id=None): "null_user_id",
        order(6, day="2026-02-30"): "invalid_date",
    }
    assert load(lake, ORDERS, "run", *expected_rejects, order(1)) == LoadReport(
        "run", "orders", "loaded", 7, 6, 1
    )
    assert_rows(
        lake.rejected(ORDERS),
        [(*row, reason, "run") for row, reason in expected_rejects.items()],
    )
    assert_rows(
        lake.curated(ORDERS),
        [(1, 1, 7, datetime(2026, 2, 9, 18, 4, 51), 20.0, date(2026, 2, 9))],
    )


def test_item_reject_precedence_is_duplicate_then_invalid_then_orphan(lake):
    load(lake, PRODUCTS, "p", product(1))
    load(lake, ORDERS, "o", order(1))
    expected_rejects = {
        item(1, order_id=9, time="2026-02-09T10:00:00", reordered=5): "duplicate:id",
        item(
            2, order_id=9, position=0, gap=-3
        ): "invalid_add_to_cart_order,negative_days_since_prior_order",
        item(3, order_id=9, product_id=9): "unknown_order_id",
        item(4, product_id=9): "unknown_product_id",
    }
    load(lake, ORDER_ITEMS, "i", *expected_rejects, item(1))
    assert_rows(
        lake.rejected(ORDER_ITEMS),
        [(*row, reason, "i") for row, reason in expected_rejects.items()],
    )
    assert column(lake.curated(ORDER_ITEMS), "id") == [1]


def test_missing_parent_tables_are_skipped_and_reported(lake):
    assert load(lake, ORDER_ITEMS, "1", item(1)).unchecked_parents == (
        "orders",
        "products",
    )
    load(lake, ORDERS, "2", order(1))
    report = load(lake, ORDER_ITEMS, "3", item(2), item(3, order_id=9))
    assert (report.unchecked_parents, report.accepted_rows) == (("products",), 1)


def test_valid_file_writes_nothing_to_quarantine(lake):
    load(lake, PRODUCTS, "1", product())
    assert not local(lake.quarantine(PRODUCTS).table.path).exists()


@pytest.mark.parametrize(
    ("rows", "status"), [([], "no_rows"), ([product(None)], "no_valid_rows")]
)
def test_load_without_valid_rows_fails_but_persists_rejects(lake, rows, status):
    with pytest.raises(LoadFailed, match=status):
        load(lake, PRODUCTS, "1", *rows)
    assert lake.rejected(PRODUCTS).count() == len(rows)
    assert not lake.table(PRODUCTS).exists()


def test_batch_load_is_idempotent(lake):
    for _ in range(2):
        load(lake, ORDERS, "1", order(1), order(2), order(None))
        assert (lake.curated(ORDERS).count(), lake.rejected(ORDERS).count()) == (2, 1)


def test_later_file_overwrites_row_even_with_older_timestamp(lake):
    load(lake, ORDERS, "1", order(1))
    load(lake, ORDERS, "2", order(1, "2026-01-01", 5.0, "2026-01-01T00:00:00"))
    assert_rows(
        lake.curated(ORDERS).select("total_amount", "date"), [(5.0, date(2026, 1, 1))]
    )


def test_concurrent_writes_to_same_table_lose_no_rows(spark, lake):
    def load_orders(key):
        return load_batch(
            lake.target(ORDERS),
            make_df(spark, ORDERS.schema, [order(key), order(None)]),
            str(key),
        )

    run_concurrently(spark, load_orders, range(3))
    assert sorted(column(lake.curated(ORDERS), "order_id")) == [0, 1, 2]
    assert sorted(column(lake.rejected(ORDERS), "_batch_id")) == ["0", "1", "2"]


def test_two_pass_backlog_load_matches_sequential_load(spark, lake, odd_tables):
    history = RawHistory(spark, odd_tables)
    backlog_lake = Lakehouse.scratch(spark)
    files = [
        (file_id, ds)
        for ds in SHOP_DATASETS[::-1]
        for file_id in set(column(history.raw(ds), "file_id"))
    ]
    files.sort(key=lambda pair: pair[0])
    sequential_reports = [
        load_batch(
            lake.target(dataset),
            history.raw(dataset).filter(col("file_id") == file_id),
            str(file_id),
        )
        for file_id, dataset in files
    ]
    backlog_reports = []
    for file_filter in ("file_id < 6", "file_id >= 6"):
        raw_dfs = {
            dataset: df.filter(file_filter) for dataset, df in history.all_raw().items()
        }
        backlog_reports += load_backlog(backlog_lake, raw_dfs, load_id=file_filter)

    assert set(backlog_reports) == set(sequential_reports)
    for dataset in SHOP_DATASETS:
        assert_rows(backlog_lake.curated(dataset), lake.curated(dataset).collect())
        assert_rows(backlog_lake.rejected(dataset), lake.rejected(dataset).collect())
        assert_rows(history.curated(dataset), lake.curated(dataset).collect())


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "upsert", "curated/order_items"),
        (Table, "replace_partitions", "rejected/orders"),
        (RunLog, "record"),
    ],
    ids=["before the child's upsert", "before the quarantine", "before the run log"],
)
def test_restart_completes_interrupted_load_without_data_loss_or_duplicates(
    spark, lake, stop
):
    files = [
        make_raw_file(lake, ORDERS, 1, order(1)),
        make_raw_file(lake, ORDER_ITEMS, 2, item(1, order_id=1), item(2, order_id=2)),
        make_raw_file(lake, ORDERS, 3, order(2), order(None), order(None)),
        make_raw_file(lake, ORDERS, 4),
    ]
    load_pending(lake, files[:1])
    with stopping(*stop), pytest.raises(Stopped):
        load_pending(lake, files)

    reports = load_pending(Lakehouse(spark, lake.root), files)

    assert [(r.batch_id, r.status) for r in reports] == [
        ("2", "loaded"),
        ("3", "loaded"),
        ("4", "no_rows"),
    ]
    assert sorted(column(lake.curated(ORDERS), "order_id")) == [1, 2]
    assert lake.rejected(ORDERS).count() == 2
    assert column(lake.curated(ORDER_ITEMS), "id") == [1]
    assert column(lake.rejected(ORDER_ITEMS), "reject_reasons") == ["unknown_order_id"]
    assert load_pending(lake, files) == []


def test_backfill_overwrites_arrival_order_results_and_is_idempotent(
    spark, lake, odd_tables
):
    history = RawHistory(spark, odd_tables)
    rebuild_curated(lake, history)
    for _ in range(2):
        reports = backfill(lake, history)
        assert_matches_sql(
            lake.curated(ORDER_ITEMS),
            get_expected_sql("backfill_order_items"),
            odd_tables,
        )
        assert sum(lake.rejected(ds).count() for ds in SHOP_DATASETS) == sum(
            r.rejected_rows for r in reports
        )


def test_dataset_without_key_rule_inserts_null_key_rows(spark):
    notes = Dataset(
        "notes", StructType().add("key", "long").add("text", "string"), key=("key",)
    )
    lake = Lakehouse.scratch(spark, [notes])
    raw_df = make_df(
        spark,
        raw_schema(notes),
        [(None, "a", 1), (None, "b", 2), (1, "c", 1), (1, "d", 2)],
    )
    load_backlog(lake, {notes: raw_df}, "all")
    assert_rows(lake.curated(notes), [(None, "a"), (None, "b"), (1, "d")])


@pytest.mark.parametrize(
    "change",
    [
        {"key": ()},
        {"key": ("sku",)},
        {"partition_by": ("year",)},
        {"conversions": {"order_id": "1"}},
    ],
)
def test_invalid_dataset_definition_raises(change):
    with pytest.raises(ValueError, match="dataset orders"):
        replace(ORDERS, **change)


def test_parent_datasets_must_be_listed_first_and_have_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="after its parents"):
        Lakehouse(spark, str(tmp_path), [ORDER_ITEMS, ORDERS])
    with pytest.raises(ValueError, match="location of orders, products"):
        load_file(
            spark,
            ORDER_ITEMS,
            "a.csv",
            batch_id="1",
            table_path=str(tmp_path),
            quarantine_path=str(tmp_path),
        )
