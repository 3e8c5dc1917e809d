from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.operators.dedupe import (
    deduplicate,
    deduplicate_with_counts,
    deduplicate_non_null_keys,
    mark_duplicates,
)
from quayside.operators.rules import filter_valid, rejected
from quayside.plans.shop import ORDERS
from tests.comparison import assert_rows
from tests.rows import INFINITY, NAN, make_df, order


def test_keeps_latest_row_and_marks_others_as_duplicates(spark):
    older = order(time="2026-02-09T10:00:00", number=9)
    newer = order(time="2026-02-09T11:00:00")
    other = order(2)
    marked_df = mark_duplicates(
        make_df(spark, ORDERS.schema, [older, newer, other]),
        ORDERS.key,
        ORDERS.precedence,
    )
    assert_rows(
        marked_df, [(*older, "duplicate:order_id"), (*newer, None), (*other, None)]
    )


def test_timestamps_compare_as_strings_and_null_ranks_lowest(spark):
    df = make_df(
        spark, ORDERS.schema, [order(time=None), order(), order(time="pending")]
    )
    assert_rows(deduplicate(df, ORDERS.key, ORDERS.precedence), [order(time="pending")])


def test_nan_ranks_highest(spark):
    df = make_df(
        spark,
        ORDERS.schema,
        [order(amount=INFINITY), order(amount=NAN), order(amount=None)],
    )
    assert_rows(deduplicate(df, ORDERS.key), [order(amount=NAN)])
    assert_rows(deduplicate_with_counts(df, ORDERS.key), [(*order(amount=NAN), 2)])


def test_null_keys_are_deduplicated_unless_excluded(spark):
    df = make_df(
        spark,
        "a int, b int, value int",
        [(1, None, 1), (1, None, 2), (1, 1, 3), (1, 1, 4)],
    )
    duplicates_df = rejected(mark_duplicates(df, ["a", "b"]))
    assert_rows(
        duplicates_df, [(1, None, 1, "duplicate:a,b"), (1, 1, 3, "duplicate:a,b")]
    )
    assert_rows(
        deduplicate_non_null_keys(df, ["a", "b"]),
        [(1, None, 1), (1, None, 2), (1, 1, 4)],
    )


def test_keeps_exactly_one_row_when_duplicates_span_partitions(spark):
    marked_df = mark_duplicates(
        spark.range(0, 1000, 1, 10).selectExpr("7 AS key"), ["key"]
    )
    assert (filter_valid(marked_df).count(), rejected(marked_df).count()) == (1, 999)


TEXTS = st.sampled_from([None, "", "a", "\uffee", "\U0001f33f"])
ROWS = st.lists(
    st.tuples(st.integers(0, 1), st.sampled_from([None, 1, 2]), TEXTS), max_size=25
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rows=ROWS)
def test_deduplication_operators_match_python_max_per_group(spark, rows):
    groups = defaultdict(list)
    for file_id, key, text in rows:
        groups[file_id, key].append(text)
    expected = [
        (*group, max(texts, key=lambda text: (text is not None, text or "")))
        for group, texts in groups.items()
    ]
    df = make_df(spark, "file int, key int, text string", rows)
    marked_df = mark_duplicates(df, ["key"], within=["file"])

    assert_rows(marked_df.drop("reject_reasons"), rows)
    assert_rows(filter_valid(marked_df), expected)
    assert_rows(deduplicate(df, ["key"], within=["file"]), expected)
    expected_with_counts = [(*row, len(groups[row[:2]]) - 1) for row in expected]
    assert_rows(
        deduplicate_with_counts(df, ["key"], within=["file"]), expected_with_counts
    )
