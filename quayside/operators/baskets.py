"""Exact item co-occurrence counts for market basket analysis, for baskets of any size."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from quayside.operators.joins import lookup_join, union_all
from quayside.scratch import materialize
from quayside.session import run_concurrently

TILE_ITEMS = 64


@dataclass(frozen=True)
class Baskets:
    """Basket contents with per-item and per-basket counts.

    Attributes:
        contents: The distinct (`basket`, `item`) pairs.
        supports: The support count (`baskets`) of each item.
        sizes: The number of distinct items (`size`) in each basket.
    """

    contents: DataFrame
    supports: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> Baskets:
        """Build baskets from `df`, counting each item once per basket. Both columns must be non-null."""
        contents = materialize(
            df.select(
                col(basket_col).alias("basket"), col(item_col).alias("item")
            ).distinct()
        )
        supports = contents.groupBy("item").agg(F.count("*").alias("baskets"))
        sizes = contents.groupBy("basket").agg(F.count("*").alias("size"))
        return cls(
            contents, *run_concurrently(df.sparkSession, materialize, [supports, sizes])
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.sizes.count()


def find_equivalent_items(baskets: Baskets) -> DataFrame:
    """Return each `item`, its support (`baskets`) and the smallest item with the same basket set (`twin`).

    Basket sets are compared by their size and a 128-bit fingerprint.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)]
    fingerprints = materialize(
        baskets.contents.groupBy("item").agg(
            struct(F.count("*").alias("baskets"), *hashes).alias("fingerprint")
        )
    )
    canonical_items = fingerprints.groupBy("fingerprint").agg(
        F.min("item").alias("twin")
    )
    return lookup_join(fingerprints, canonical_items, "fingerprint").select(
        "item", "fingerprint.baskets", "twin"
    )


def find_frequent_pairs(
    baskets: Baskets,
    min_support: int,
    tile_size: int = TILE_ITEMS,
    max_ratio: float = math.inf,
) -> DataFrame:
    """Return the item pairs `a` < `b` that co-occur in at least `min_support` baskets.

    The result includes the support of the pair (`baskets`) and of each item (`baskets_a`, `baskets_b`).
    Pairs in which one item has more than `max_ratio` times the support of the other are skipped.
    Three optimizations avoid quadratic cost on large baskets while keeping the counts exact:

    1. Items with support below `min_support` can't be part of a frequent pair and are pruned.
    2. Each item defers its `min_support` - 1 largest baskets of more than `tile_size` items. Every
       frequent pair is still found, because neither item can have deferred the smallest basket that
       they share. The deferred baskets are then probed only for the candidate pairs.
    3. The remaining items of a large basket are split into tiles, which are distributed across tasks.
    """
    frequent_items = baskets.supports.filter(col("baskets") >= min_support)
    contents = lookup_join(
        baskets.contents, frequent_items.withColumnRenamed("baskets", "support"), "item"
    )
    large_sizes = materialize(baskets.sizes.filter(col("size") > tile_size))
    large_baskets = materialize(lookup_join(contents, large_sizes, "basket"))
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    deferred = materialize(
        large_baskets.withColumn("place", size_rank).filter(col("place") < min_support)
    )
    small_baskets = lookup_join(
        contents, large_sizes, "basket", "left_anti"
    ).withColumn("size", lit(tile_size))
    items_to_pair = small_baskets.unionByName(
        large_baskets.join(deferred, ["basket", "item"], "left_anti")
    )
    pair_counts = _count_pairs(items_to_pair, tile_size, max_ratio)
    item_stats = frequent_items.join(
        deferred.groupBy("item").agg(collect_list("basket")), "item", "left"
    )
    for side in "ab":
        pair_counts = lookup_join(
            pair_counts, item_stats.toDF(side, f"baskets_{side}", f"aside_{side}"), side
        )
    return _add_large_basket_counts(pair_counts, large_baskets, min_support)


def _count_pairs(contents: DataFrame, tile_size: int, max_ratio: float) -> DataFrame:
    """Count co-occurrences with a tiled self-join.

    Each item is paired with the smaller items in its own tile and all items in its basket's earlier tiles.
    """
    tiled = contents.withColumn(
        "tile", expr(f"pmod(xxhash64(item), ceil(size / {tile_size}))")
    )
    replicated = tiled.selectExpr(
        "basket",
        "item AS visitor",
        "support AS visitor_support",
        "tile AS home",
        "explode(sequence(0, tile)) AS tile",
    )
    pairs = replicated.join(tiled.hint("merge"), ["basket", "tile"]).filter(
        "tile < home OR item < visitor"
    )
    if max_ratio < math.inf:
        support_cols = ("support", "visitor_support")
        pairs = pairs.filter(
            greatest(*support_cols) <= max_ratio * least(*support_cols)
        )
    pair_cols = [
        least("item", "visitor").alias("a"),
        greatest("item", "visitor").alias("b"),
    ]
    return pairs.groupBy(*pair_cols).agg(F.count("*").alias("together"))


def _add_large_basket_counts(
    pair_counts: DataFrame, large_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Add deferred basket counts to the pairs that can still reach `min_support`, and keep those that do."""
    probes = (
        pair_counts.withColumn(
            "aside",
            expr("array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"),
        )
        .filter(col("together") + F.size("aside") >= min_support)
        .select(
            "a",
            "b",
            "together",
            "baskets_a",
            "baskets_b",
            explode_outer("aside").alias("basket"),
        )
    )
    for side in "ab":
        membership = large_baskets.selectExpr(
            "basket", f"item AS {side}", f"true AS holds_{side}"
        )
        probes = probes.join(membership, ["basket", side], "left")
    return (
        probes.groupBy("a", "b", "baskets_a", "baskets_b")
        .agg(expr("max(together) + count_if(holds_a AND holds_b) AS baskets"))
        .filter(col("baskets") >= min_support)
        .select("a", "b", "baskets", "baskets_a", "baskets_b")
    )


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return the itemsets of 2 to `max_size` items that occur in at least `min_support` baskets.

    Each row holds the sorted `items` and their support (`baskets`).

    Itemsets grow one item at a time, Apriori-style. Only candidates with frequent subsets are counted,
    so a basket's subsets are never enumerated. During the search the rarest item comes first: matching
    starts from its few baskets, and a popular item is only checked for membership, never expanded.
    """
    rarest_first = "if(baskets_a <= baskets_b, array(a, b), array(b, a)) AS items"
    levels = [
        materialize(
            find_frequent_pairs(baskets, min_support).selectExpr(
                rarest_first, "baskets"
            )
        )
    ]
    matches = baskets.contents.selectExpr("basket", "array(item) AS items")
    for size in range(3, max_size + 1):
        candidates = _generate_candidates(levels[-1], size)
        if size == 3:
            matches = _find_candidate_baskets(
                matches,
                candidates.selectExpr("slice(items, 1, 2) AS items").distinct(),
                baskets,
            )
        matches = materialize(_find_candidate_baskets(matches, candidates, baskets))
        counts = matches.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(counts.filter(col("baskets") >= min_support))
    return union_all(levels).withColumn("items", sort_array("items"))


def _generate_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of `size` items whose subsets without the first, second or last item are all frequent."""
    prefixes = frequent_itemsets.selectExpr(
        "items[0] AS first", f"slice(items, 2, {size - 2}) AS middle"
    )
    suffixes = frequent_itemsets.selectExpr(
        f"slice(items, 1, {size - 2}) AS middle", f"items[{size - 2}] AS last"
    )
    candidates = prefixes.join(suffixes, "middle").selectExpr(
        "concat(array(first), middle, array(last)) AS items",
        f"concat(array(first), slice(middle, 2, {size - 3}), array(last)) AS without_second",
    )
    frequent_subsets = frequent_itemsets.selectExpr("items AS without_second")
    return candidates.join(frequent_subsets, "without_second", "left_semi").select(
        "items"
    )


def _find_candidate_baskets(
    prefix_matches: DataFrame, candidates: DataFrame, baskets: Baskets
) -> DataFrame:
    """Return the baskets containing each candidate, given those containing all but its last item."""
    extensions = candidates.selectExpr(
        "slice(items, 1, size(items) - 1) AS items",
        "element_at(items, -1) AS item",
        "items AS longer",
    )
    return (
        prefix_matches.join(extensions, "items")
        .join(baskets.contents, ["basket", "item"], "left_semi")
        .selectExpr("basket", "longer AS items")
    )
