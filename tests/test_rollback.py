from datetime import date

from quayside.jobs.rollback import rollback_batch
from quayside.plans.shop import ORDERS
from tests.comparison import assert_rows
from tests.rows import order
from tests.test_redrive import load


def stored(lake):
    return lake.catalog.sql("SELECT order_id, total_amount, date FROM orders")


def test_rollback_is_permanent_and_preserves_later_batches(lake):
    first_date = date(2026, 1, 1)
    third_date = date(2026, 3, 3)
    load(
        lake,
        ORDERS,
        "z",
        order(1, str(first_date), 1.0),
        order(2, str(first_date), 1.0),
    )
    load(
        lake,
        ORDERS,
        "wrong: a/b",
        *[order(key, "2026-02-02", 2.0) for key in (1, 2, 3)]
    )
    load(lake, ORDERS, "a", order(2, str(third_date), 3.0))
    for _ in range(2):
        assert_rows(
            rollback_batch(lake, ORDERS, "wrong: a/b"),
            [(1, "restored"), (2, "superseded"), (3, "removed")],
        )
        assert_rows(stored(lake), [(1, 1.0, first_date), (2, 3.0, third_date)])
    assert_rows(rollback_batch(lake, ORDERS, "a"), [(2, "restored")])
    assert_rows(rollback_batch(lake, ORDERS, "never loaded"), [])
    assert_rows(stored(lake), [(1, 1.0, first_date), (2, 1.0, first_date)])
    assert set(lake.table(ORDERS).snapshot().folders) == {(str(first_date),)}
