from datetime import datetime

from quayside.jobs.uploads import (
    store_uploads,
    ingest_uploads,
    redrive_uploads,
    read_stored_uploads,
)
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.sources.inputs import UPLOAD_SCHEMA
from tests.comparison import assert_rows
from tests.rows import column, to_csv_text, make_df, item, order, product


def uploads(spark, *rows):
    return make_df(
        spark,
        UPLOAD_SCHEMA,
        [
            (upload_id, key, datetime(2026, upload_id, 1), text)
            for upload_id, key, text in rows
        ],
    )


def test_incremental_load_uses_existing_tables_and_is_idempotent(spark, lake):
    ingest_uploads(
        lake,
        uploads(spark, (1, "raw/orders/a.csv", to_csv_text(ORDERS, [order(1)]))),
        "first",
    )
    incremental_df = uploads(
        spark,
        (
            2,
            "raw/order_items/a.csv",
            to_csv_text(ORDER_ITEMS, [item(1, order_id=1), item(2, order_id=2)]),
        ),
        (3, "raw/orders/b.csv", to_csv_text(ORDERS, [order(1), order(2)])),
        (4, "raw/refunds/a.csv", to_csv_text(ORDERS, [order(3)])),
    )
    for _ in range(2):
        assert_rows(
            ingest_uploads(lake, incremental_df, "second").drop(
                "object_key", "dataset"
            ),
            [
                (2, "loaded", 2, 1, 1, 0),
                (3, "loaded", 2, 0, 1, 1),
                (4, "unknown_dataset", 0, 0, 0, 0),
            ],
        )
        assert column(lake.rejected(ORDER_ITEMS), "_batch_id") == ["2"]


def test_early_upload_is_redriven_once_and_original_rejects_are_retained(spark, lake):
    uploads_df = uploads(
        spark,
        (1, "raw/orders/a.csv", to_csv_text(ORDERS, [order(1)])),
        (
            2,
            "raw/order_items/a.csv",
            to_csv_text(ORDER_ITEMS, [item(1, order_id=2), item(2, order_id=9)]),
        ),
        (3, "raw/orders/b.csv", to_csv_text(ORDERS, [order(2)])),
        (4, "raw/orders/c.csv", ""),
    )
    ingest_uploads(lake, uploads_df, "first")
    for _ in range(2):
        assert_rows(
            redrive_uploads(lake, uploads_df, "again").drop("object_key", "dataset"),
            [(2, "loaded", 2, 1, 1, 0)],
        )
    assert redrive_uploads(lake, uploads_df, "once more").isEmpty()
    assert sorted(column(lake.rejected(ORDER_ITEMS), "id")) == [1, 2, 2]


def test_successful_upload_removes_failed_upload_with_same_object_key(spark, lake):
    valid_csv = to_csv_text(PRODUCTS, [product(name="Café")])
    first_df = uploads(
        spark, (1, "raw/products/shop/a.csv", ""), (2, "raw/products/b.csv", "")
    )
    second_df = uploads(spark, (3, "raw/products/shop/a.csv", valid_csv))
    for load_id, uploads_df in {"first": first_df, "second": second_df}.items():
        store_uploads(lake, uploads_df, ingest_uploads(lake, uploads_df, load_id))
    stored_df = read_stored_uploads(lake).select("object_key", "upload_id", "content")
    assert_rows(
        stored_df,
        [("raw/products/b.csv", 2, ""), ("archived/products/a.csv", 3, valid_csv)],
    )
