from quayside.jobs.load import load_batch
from quayside.jobs.redrive import redrive_orphans
from quayside.jobs.sweep import sweep_raw_zone
from quayside.plans.screening import apply_conversions
from quayside.plans.shop import ORDER_ITEMS, ORDERS
from quayside.reports.operations import get_reject_history
from tests.comparison import assert_rows
from tests.rows import to_csv_text, land_file, make_df, item, order


def load(lake, dataset, batch_id, *rows):
    return load_batch(
        lake.target(dataset), make_df(lake.spark, dataset.schema, rows), batch_id
    )


def test_retry_succeeds_after_parent_orders_arrive_and_retains_reject_history(lake):
    load(lake, ORDERS, "1", order(1))
    land_file(
        lake,
        "raw/order_items/early.csv",
        to_csv_text(ORDER_ITEMS, [item(1, order_id=2), item(2, order_id=9)]),
    )
    assert [sweep_raw_zone(lake, retry_failed=True)[0].status for _ in range(2)] == [
        "no_valid_rows"
    ] * 2
    load(lake, ORDERS, "3", order(2))
    assert sweep_raw_zone(lake) == []
    (report,) = sweep_raw_zone(lake, retry_failed=True)
    assert (report.status, report.accepted_rows, report.table_rows) == ("loaded", 1, 1)
    assert_rows(
        get_reject_history(lake).select("attempt", "row_count"),
        [(1, 2), (2, 2), (3, 1)],
    )
    assert sweep_raw_zone(lake, retry_failed=True) == []


def test_redrive_overwrites_only_older_rows_regardless_of_batch_id(lake):
    load(lake, ORDERS, "1", order(1))
    load(
        lake,
        ORDER_ITEMS,
        "9z",
        item(1, order_id=1),
        *[item(key, order_id=2) for key in (2, 3)],
        item(4, order_id=9)
    )
    load(
        lake,
        ORDER_ITEMS,
        "0a",
        item(1, order_id=2),
        item(2, order_id=1),
        item(3, order_id=2, position=5),
    )
    load(lake, ORDERS, "11", order(2))
    for _ in range(2):
        outcomes_df = redrive_orphans(lake, ORDER_ITEMS).select(
            "id", "_batch_id", "outcome"
        )
        resolved = [
            (1, "0a", "merged"),
            (2, "9z", "superseded"),
            (3, "9z", "superseded"),
            (3, "0a", "merged"),
        ]
        assert_rows(outcomes_df, [*resolved, (4, "9z", "unknown_order_id")])
        curated_df = lake.curated(ORDER_ITEMS).select(
            "id", "order_id", "add_to_cart_order"
        )
        assert_rows(curated_df, [(1, 2, 1), (2, 1, 1), (3, 2, 5)])
    assert lake.rejected(ORDER_ITEMS).count() == 5


def test_redrive_does_not_overwrite_row_with_unknown_load_order(spark, lake):
    lake.table(ORDER_ITEMS).overwrite(
        apply_conversions(
            make_df(spark, ORDER_ITEMS.schema, [item(1, order_id=1)]), ORDER_ITEMS
        )
    )
    load(lake, ORDERS, "a", order(1))
    load(lake, ORDER_ITEMS, "c", item(1, order_id=2), item(2, order_id=2))
    load(lake, ORDERS, "d", order(2))
    redrive_orphans(lake, ORDER_ITEMS)
    assert_rows(lake.curated(ORDER_ITEMS).select("id", "order_id"), [(1, 1), (2, 2)])
