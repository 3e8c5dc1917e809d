"""Compare order-dependent operators with plain Python when a group spans many range partitions."""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from quayside.operators.ordered import exact_median, with_predecessor
from tests.comparison import assert_rows
from tests.rows import make_df


@pytest.fixture
def values(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    by_group = defaultdict(list)
    for group in rng.choices(range(12), weights=[1] * 5 + [30] + [1] * 6, k=300):
        by_group[group].append(rng.randrange(-40, 40) / 4)
    return {**by_group, 20: [1.0], 21: [1.0, 2.0]}


def test_with_predecessor_finds_previous_row_across_range_partitions(spark, values):
    ranked = {
        group: sorted((value, i) for i, value in enumerate(samples))
        for group, samples in values.items()
    }
    df = make_df(
        spark,
        "team int, value double, tie int",
        [(group, *row) for group in ranked for row in ranked[group]],
    )
    expected = [
        (group, *row, *prev_row)
        for group, rows in ranked.items()
        for row, prev_row in zip(rows, [(None, None), *rows])
    ]
    result_df = with_predecessor(df, "team", ["value", "tie"], "before")
    assert_rows(result_df.select("team", "value", "tie", "before.*"), expected)


def test_median_is_exact_across_range_partitions(spark, values):
    counts = [
        (group, value, n)
        for group, samples in values.items()
        for value, n in Counter(samples).items()
    ]
    medians_df = exact_median(
        make_df(spark, "team int, value double, n long", counts), "team", "value", "n"
    )
    assert_rows(
        medians_df,
        [(group, statistics.median(samples)) for group, samples in values.items()],
    )
