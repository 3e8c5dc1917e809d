import pytest

from quayside.operators.foreign_keys import ParentKeys, check_parents
from quayside.plans.shop import ITEM_ORDER_FK, ITEM_PRODUCT_FK
from tests.comparison import assert_rows
from tests.rows import column, make_df


def keys(spark, *values, gather=ParentKeys.of):
    return gather(make_df(spark, "key long", [(value,) for value in values]), "key")


@pytest.fixture
def items(spark):
    return make_df(
        spark, "order_id long, product_id long", [(1, 1), (2, 1), (1, 2), (2, 2)]
    )


def test_orphan_reports_only_first_foreign_key_violation(spark, items):
    checked_df = check_parents(
        items, {ITEM_ORDER_FK: keys(spark, 1, 1), ITEM_PRODUCT_FK: keys(spark, 1)}
    )
    assert_rows(
        checked_df,
        [
            (1, 1, None),
            (2, 1, "unknown_order_id"),
            (1, 2, "unknown_product_id"),
            (2, 2, "unknown_order_id"),
        ],
    )


def test_missing_parent_table_is_skipped_and_logged(spark, items, caplog):
    checked_df = check_parents(
        items, {ITEM_ORDER_FK: None, ITEM_PRODUCT_FK: keys(spark, 1)}
    )
    assert_rows(
        checked_df,
        [
            (1, 1, None),
            (2, 1, None),
            (1, 2, "unknown_product_id"),
            (2, 2, "unknown_product_id"),
        ],
    )
    assert "orders doesn't exist yet" in caplog.text


@pytest.mark.parametrize(
    ("gather", "reason"),
    [(ParentKeys.of, "unknown_order_id"), (ParentKeys.unless_empty, None)],
)
def test_empty_parent_table_rejects_all_rows_unless_skipped(
    spark, items, gather, reason
):
    checked_df = check_parents(items, {ITEM_ORDER_FK: keys(spark, gather=gather)})
    assert column(checked_df, "reject_reasons") == [reason] * 4


def test_null_foreign_key_never_matches(spark):
    checked_df = check_parents(
        make_df(spark, "order_id long", [(None,)]), {ITEM_ORDER_FK: keys(spark, None)}
    )
    assert_rows(checked_df, [(None, "unknown_order_id")])


def test_bit_packed_keys_are_exact_at_word_boundaries_and_int64_limits(spark):
    boundary_keys = [
        boundary + offset
        for boundary in (-(2**63) + 1, -64, 0, 63, 2**32, 2**63 - 2)
        for offset in (-1, 0, 1)
    ]
    child_df = make_df(spark, "order_id long", [(key,) for key in boundary_keys])
    for parent_keys in (boundary_keys[::2], boundary_keys[1::2]):
        checked_df = check_parents(child_df, {ITEM_ORDER_FK: keys(spark, *parent_keys)})
        assert_rows(
            checked_df,
            [
                (key, None if key in parent_keys else "unknown_order_id")
                for key in boundary_keys
            ],
        )


def test_string_keys_are_case_sensitive(spark):
    parent_keys = ParentKeys.of(make_df(spark, "key string", [("a",), ("a",)]), "key")
    checked_df = check_parents(
        make_df(spark, "order_id string", [("a",), ("A",)]),
        {ITEM_ORDER_FK: parent_keys},
    )
    assert_rows(checked_df, [("a", None), ("A", "unknown_order_id")])


def test_child_rows_match_only_parent_keys_from_earlier_files(spark):
    orders_df = make_df(spark, "key long, file long", [(1, 10), (2, 20), (2, 40)])
    items_df = make_df(
        spark,
        "order_id long, file long",
        [(2, file_id) for file_id in (5, 10, 15, 20, 25)],
    )
    checked_df = check_parents(
        items_df, {ITEM_ORDER_FK: ParentKeys.arriving(orders_df, "key", "file")}
    )
    assert column(checked_df.orderBy("file"), "reject_reasons") == [
        None,
        None,
        *["unknown_order_id"] * 2,
        None,
    ]


def test_existing_parent_keys_are_visible_to_all_files(spark):
    orders_df = make_df(spark, "key long, file long", [(1, 10), (2, 10)])
    existing_df = make_df(spark, "key long", [(1,)])
    items_df = make_df(spark, "order_id long, file long", [(1, 5), (2, 5)])
    checked_df = check_parents(
        items_df,
        {ITEM_ORDER_FK: ParentKeys.arriving(orders_df, "key", "file", existing_df)},
    )
    assert_rows(checked_df, [(1, 5, None), (2, 5, "unknown_order_id")])
