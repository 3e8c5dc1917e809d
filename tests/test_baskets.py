"""Test frequent itemset mining and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from quayside.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from quayside.operators.components import connected_components
from tests.comparison import assert_rows
from tests.rows import make_df


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(3)
    sizes = [1, 1, 2, 3, 4, 6] * 12 + [25, 30, 40, 40, 60]
    overlapping_baskets = [
        [-2, 3, 7, 11, extra_item] for extra_item in (20, 20, 20, 20, 21, 22)
    ]
    return [
        rng.choices(range(-2, 28), weights=[9, 9, 9, *[1] * 27], k=size)
        for size in sizes
    ] + overlapping_baskets


@pytest.fixture(scope="module")
def baskets(spark, contents):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return Baskets.of(make_df(spark, "cart long, thing long", rows), "cart", "thing")


def brute_force_itemset_counts(contents, size):
    return Counter(
        itemset
        for items in contents
        for itemset in combinations(sorted(set(items)), size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_items"), [(1, 4), (3, 4), (6, 2), (3, 1000)]
)
def test_frequent_pairs_match_brute_force_for_any_tile_size(
    baskets, contents, min_baskets, tile_items
):
    item_counts = brute_force_itemset_counts(contents, 1)
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in brute_force_itemset_counts(contents, 2).items()
        if n >= min_baskets
    ]
    assert_rows(find_frequent_pairs(baskets, min_baskets, tile_items), expected)


def test_frequent_itemsets_match_brute_force(baskets, contents):
    expected = [
        (list(items), n)
        for size in (2, 3, 4)
        for items, n in brute_force_itemset_counts(contents, size).items()
        if n >= 5
    ]
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert_rows(find_frequent_itemsets(baskets, 5, 4), expected)


def test_basket_with_all_items_counts_toward_support_without_pair_explosion(spark):
    items_df = spark.range(60_000)
    small_baskets_df = items_df.selectExpr(
        "explode(array(id DIV 2, -2 - id DIV 2)) AS cart", "id"
    )
    baskets = Baskets.of(
        small_baskets_df.union(items_df.selectExpr("-1", "id")), "cart", "id"
    )
    assert_rows(
        find_frequent_pairs(baskets, 3).groupBy("baskets").count(), [(3, 30_000)]
    )


def test_large_baskets_avoid_pair_explosion_when_no_item_meets_min_support_in_them(
    spark,
):
    items_df = spark.range(400_000)
    small_baskets_df = items_df.filter("id < 1000").selectExpr("id DIV 2 AS cart", "id")
    large_baskets_df = items_df.selectExpr(
        "explode(array(-1 - id DIV 50000, -101 - id DIV 50000))", "id"
    )
    assert_rows(
        find_frequent_pairs(
            Baskets.of(small_baskets_df.union(large_baskets_df), "cart", "id"), 3
        )
        .groupBy("baskets")
        .count(),
        [(3, 500)],
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(5).sample(range(100, 200), 100)
    edges = [
        *zip(path, path[1:]),
        *[(50, leaf) for leaf in range(10, 40)],
        (-1, 2),
        (2, 3),
        (3, -1),
        (3, 2),
        (7, 7),
    ]
    expected_components = {100: path, 10: [50, *range(10, 40)], -1: [-1, 2, 3]}
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), "a", "b"
    )
    assert_rows(
        components_df,
        [
            (node, min_node)
            for min_node, nodes in expected_components.items()
            for node in nodes
        ],
    )
