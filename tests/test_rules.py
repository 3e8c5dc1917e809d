import re
from datetime import datetime
from itertools import combinations

import pytest

from quayside.functions.parsing import strict_date, strict_timestamp
from quayside.operators.rules import (
    REJECT_REASONS,
    Rule,
    check_rules,
    filter_valid,
    rejected,
)
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from tests.comparison import assert_rows
from tests.rows import INFINITY, NAN, column, make_df, item, order, product

# Synthetic timestamps and dates that are intentionally invalid.
BAD_TIMES = [
    None,
    "",
    "pending",
    "2026-2-9T18:04:51",
    "2026-02-09T8:04:51",
    "2026-02-09 18:04:51",
    "2026-02-09T18:04:51Z",
    "2026-02-09T18:04:51.250",
    " 2026-02-09T18:04:51",
    "2026-02-09T18:04:51\n",
    "2026-02-30T18:04:51",
    "2026-02-09T24:00:00",
    "2026-02-09T18:04:60",
]
BAD_DAYS = [
    None,
    "n/a",
    "2026-2-9",
    "20260209",
    "2026-02-09T00:00:00",
    "2026-02-29",
    "2026-13-01",
    "0000-01-01",
]


def assert_reject_reasons(spark, dataset, cases):
    validated_df = check_rules(
        make_df(spark, dataset.schema, [row for row, _ in cases]), dataset.rules
    )
    assert_rows(validated_df, [(*row, reasons) for row, reasons in cases])


def test_product_rules(spark):
    cases = [
        (product(), None),
        (product(product_id=None), "null_product_id"),
        (product(department_id=None), "null_department_id"),
        (product(department="  "), "blank_department"),
        (product(name=None), "blank_product_name"),
        (product(department="\t", name="\xa0"), None),
        (
            product(None, None, "", " "),
            "null_product_id,null_department_id,blank_department,blank_product_name",
        ),
    ]
    assert_reject_reasons(spark, PRODUCTS, cases)


def test_order_rules(spark):
    cases = [
        *[(order(amount=amount), None) for amount in (0.0, -0.0, NAN, INFINITY)],
        *[(order(amount=amount), "negative_total_amount") for amount in (-0.01, None)],
        (order(number=None, day="2000-01-01"), None),
        (order(order_id=None), "null_order_id"),
        (
            order(user_id=None, day=None, amount=-5.0),
            "null_user_id,invalid_date,negative_total_amount",
        ),
    ]
    assert_reject_reasons(spark, ORDERS, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_and_dates_must_be_valid_and_match_exact_format(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = [
        (order(time="2024-02-29T23:59:59", day="2024-02-29"), None),
        (order(time="2026-03-08T02:30:00"), None),
        *[(order(time=time), "invalid_order_timestamp") for time in BAD_TIMES],
        *[(order(day=day), "invalid_date") for day in BAD_DAYS],
    ]
    assert_reject_reasons(spark, ORDERS, cases)


@pytest.mark.parametrize(
    ("good", "parse"),
    [("2024-02-19", strict_date), ("2024-02-19T13:04:51", strict_timestamp)],
)
def test_strict_parsing_matches_python_on_one_and_two_character_mutations(
    spark, good, parse
):
    def is_valid(text):
        try:
            return bool(
                re.fullmatch(re.sub(r"\d", "[0-9]", good), text)
                and datetime.fromisoformat(text)
            )
        except ValueError:
            return False

    # Generate synthetic corrupted inputs by replacing or deleting up to two characters.
    replacements = ["", *"039-+:.TZ \t\x7f\u0667"]
    texts = {
        good[:i] + first_char + good[i + 1 : j] + second_char + good[j + 1 :]
        for i, j in combinations(range(len(good)), 2)
        for first_char in [good[i], *replacements]
        for second_char in [good[j], *replacements]
    }
    df = make_df(spark, "text string", [(text,) for text in texts])
    assert set(column(df.filter(f"{parse('text')} IS NOT NULL"), "text")) == set(
        filter(is_valid, texts)
    )


def test_item_rules(spark):
    cases = [
        (item(gap=None), None),
        (item(gap=0, reordered=1), None),
        (item(gap=-3), "negative_days_since_prior_order"),
        *[
            (item(position=position), "invalid_add_to_cart_order")
            for position in (0, None)
        ],
        *[(item(reordered=flag), "invalid_reordered") for flag in (2, -1, None)],
        (item(None, None, None), "null_id,null_order_id,null_product_id"),
        (item(day="", time=""), "invalid_order_timestamp,invalid_date"),
    ]
    assert_reject_reasons(spark, ORDER_ITEMS, cases)


def test_null_condition_counts_as_rule_violation(spark):
    validated_df = check_rules(
        make_df(spark, "n int", [(1,), (0,), (None,)]), [Rule("it's small", "n > 0")]
    )
    assert column(filter_valid(validated_df), "n") == [1]
    assert_rows(rejected(validated_df), [(0, "it's small"), (None, "it's small")])


def test_all_rows_pass_without_rules(spark):
    assert column(check_rules(spark.range(2), []), REJECT_REASONS) == [None, None]


def test_existing_reject_reason_is_preserved(spark):
    df = make_df(spark, f"n int, {REJECT_REASONS} string", [(0, "duplicate:n")])
    assert column(check_rules(df, [Rule("small", "n > 0")]), REJECT_REASONS) == [
        "duplicate:n"
    ]
