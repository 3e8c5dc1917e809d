"""Product reports: best sellers, reorder rates and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
)

from quayside.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    find_equivalent_items,
)
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize


def best_sellers(items: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each department's top products by order count. For the ranking, each task shuffles only its local top N."""
    rank_window = Window.partitionBy("department_id").orderBy(
        desc("orders"), "product_id"
    )
    return (
        items.groupBy("product_id")
        .agg(count_distinct("order_id").alias("orders"))
        .join(products, "product_id")
        .select(
            "department_id",
            row_number().over(rank_window).alias("position"),
            "product_id",
            "product_name",
            "orders",
        )
        .filter(col("position") <= top_n)
    )


def reorder_rates(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute buyer count, reorder metrics and mean cart position for every product, including unsold ones."""
    sales = items.groupBy("product_id").agg(
        count("*").alias("item_rows"),
        count_distinct("user_id").alias("buyers"),
        avg("reordered").alias("reorder_rate"),
        avg("add_to_cart_order").alias("mean_cart_position"),
        avg("days_since_prior_order").alias("mean_days_since_prior"),
    )
    return (
        products.select("product_id")
        .join(sales, "product_id", "left")
        .fillna(0, ["item_rows", "buyers"])
    )


def bought_together(items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with confidence and lift."""
    baskets = Baskets.of(items, "order_id", "product_id")
    return find_frequent_pairs(baskets, min_baskets).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "baskets",
        "baskets / baskets_a AS confidence",
        f"baskets / baskets_a * {baskets.count()} / baskets_b AS lift",
    )


def bundle_candidates(
    items: DataFrame,
    min_baskets: int = 10,
    support_divisor: int = 2000,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets found in at least `min_baskets` orders and at least 1 / `support_divisor` of all orders."""
    baskets = Baskets.of(items, "order_id", "product_id")
    min_support = max(
        min_baskets, (baskets.count() + support_divisor - 1) // support_divisor
    )
    return find_frequent_itemsets(baskets, min_support, max_size).selectExpr(
        "array_join(cast(items AS array<string>), ',') AS product_ids",
        "size(items) AS set_size",
        "baskets",
    )


def product_families(
    items: DataFrame, min_baskets: int = 3, jaccard_divisor: int = 10
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, each labeled with its lowest product id.

    Two products share an edge if they co-occur in at least `min_baskets` orders and their Jaccard similarity is
    at least 1 / `jaccard_divisor`. Products that are always bought together have the same edges, so only one
    representative is paired, and never with a product that has over `jaccard_divisor` times its support.
    """
    baskets = Baskets.of(items, "order_id", "product_id")
    frequent = materialize(
        find_equivalent_items(baskets).filter(col("baskets") >= min_baskets)
    )
    pruned_baskets = Baskets.of(
        lookup_join(
            baskets.contents, frequent.filter("item = twin"), "item", "left_semi"
        ),
        "basket",
        "item",
    )
    pairs = find_frequent_pairs(pruned_baskets, min_baskets, max_ratio=jaccard_divisor)
    edges = pairs.filter(
        f"baskets * {jaccard_divisor} >= baskets_a + baskets_b - baskets"
    ).select("a", "b")
    components = connected_components(
        edges.union(frequent.select("item", "twin")), "a", "b"
    )
    components_with_size = lookup_join(
        components, components.groupBy("component").count(), "component"
    )
    return baskets.supports.join(
        components_with_size, expr("item = node"), "left"
    ).selectExpr(
        "item AS product_id",
        "coalesce(component, item) AS group_id",
        "coalesce(count, 1) AS group_size",
    )
