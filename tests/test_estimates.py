"""Test sketch-based reports against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from quayside.queries.analytics import approx_active_buyers, approx_amount_quantiles
from quayside.queries.quality import approx_hot_keys
from quayside.reports.profiles import estimate_hot_keys
from tests.comparison import fetch_expected_rows


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, tables):
    buyers = defaultdict(list)
    for day, user_id in fetch_expected_rows(
        "SELECT date, user_id FROM curated_orders", tables
    ):
        buyers[day].append(user_id)
    rows = approx_active_buyers(spark, tables).collect()
    assert sorted((row.date, row.orders) for row in rows) == sorted(
        (day, len(buyers[day])) for day in buyers
    )
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 28), estimates):
            exact_count = len(
                {
                    user_id
                    for order_day in buyers
                    if 0 <= (day - order_day).days < window_days
                    for user_id in buyers[order_day]
                }
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_quantiles_are_observed_amounts_within_rank_error(spark, tables):
    finite_amounts_sql = "SELECT date, list(total_amount ORDER BY total_amount) FROM curated_orders WHERE isfinite(total_amount)"
    amounts = dict(fetch_expected_rows(f"{finite_amounts_sql} GROUP BY date", tables))
    rows = approx_amount_quantiles(spark, tables).collect()
    assert sorted((row.date, row.orders) for row in rows) == sorted(
        (day, len(amounts[day])) for day in amounts
    )
    for day, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(amounts[day], estimate) + 1,
                bisect_right(amounts[day], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_hot_keys(result_df, exact_counts, total_rows):
    estimated_counts = {
        (name, value): count for name, value, count in result_df.collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.005 * total_rows


def test_reports_all_hot_keys_and_no_rare_keys(spark, tables):
    columns = ["id", "order_id", "user_id", "product_id"]
    rows = fetch_expected_rows(
        f"SELECT {', '.join(columns)} FROM raw_order_items", tables
    )
    exact_counts = Counter(
        (name, "null" if value is None else str(value))
        for row in rows
        for name, value in zip(columns, row)
    )
    assert_hot_keys(approx_hot_keys(spark, tables), exact_counts, len(rows))


def test_detects_hot_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN NULL WHEN id % 250 = 1 THEN -1 ELSE id END AS key"
    )
    df = spark.range(0, 200_000, 1, 8).selectExpr(key_expr)
    assert_hot_keys(
        estimate_hot_keys(df, ["key"]),
        Counter({("key", "null"): 2_000, ("key", "-1"): 800}),
        200_000,
    )
