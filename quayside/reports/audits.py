"""Consistency checks on the curated tables, for issues that row-level validation at load time can't detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quayside.operators.joins import lookup_join
from quayside.operators.ordered import with_predecessor

# Maps each finding to a SQL expression for the number of affected items, or null if it doesn't apply.
_ORDER_FINDINGS = {
    "missing_order": "if(date IS NULL, items, NULL)",
    "no_items": "if(items IS NULL, 0L, NULL)",
    "date_not_timestamp_day": "if(date != date(order_timestamp), coalesce(items, 0), NULL)",
    "item_user_differs": "if(date IS NOT NULL AND other_user > 0, other_user, NULL)",
    "item_date_differs": "if(other_date > 0, other_date, NULL)",
}


def order_findings(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find inconsistencies within an order or between it and its items. Returns one row per order and finding."""
    item_counts = items.groupBy(
        "order_id", col("user_id").alias("item_user"), col("date").alias("item_date")
    ).count()
    per_order = (
        lookup_join(
            item_counts,
            orders.select("order_id", "user_id", "date"),
            "order_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            expr("sum(count) AS items"),
            expr("sum(if(item_user = user_id, 0, count)) AS other_user"),
            expr("sum(if(item_date != date, count, 0)) AS other_date"),
        )
    )
    stack_args = ", ".join(
        f"'{name}', {count_sql}" for name, count_sql in _ORDER_FINDINGS.items()
    )
    return (
        orders.join(per_order, "order_id", "full")
        .selectExpr(
            "order_id",
            f"stack({len(_ORDER_FINDINGS)}, {stack_args}) AS (finding, item_rows)",
        )
        .filter("item_rows IS NOT NULL")
    )


def department_conflicts(products: DataFrame) -> DataFrame:
    """Return products whose department name differs from the most common name for their department id."""
    most_common_names = (
        products.groupBy("department_id", "department")
        .count()
        .groupBy("department_id")
        .agg(expr("min(struct(-count, department)).department AS usual_department"))
    )
    return (
        lookup_join(products, most_common_names, "department_id")
        .filter("department != usual_department")
        .selectExpr(
            "product_id",
            "department_id",
            "department",
            "usual_department",
            "lower(trim(department)) = lower(trim(usual_department)) AS spelling_only",
        )
    )


def order_gaps(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare the actual days since the user's previous order with the value recorded on each order's items."""
    stated_gaps = items.groupBy("order_id").agg(
        F.min("days_since_prior_order").alias("stated_days")
    )
    order_history = orders.select("user_id", "order_timestamp", "order_id")
    return (
        with_predecessor(
            order_history, "user_id", ["order_timestamp", "order_id"], "prior"
        )
        .join(stated_gaps, "order_id", "left")
        .selectExpr(
            "order_id",
            "user_id",
            "prior.order_id AS prior_order_id",
            "datediff(date(order_timestamp), date(prior.order_timestamp)) AS actual_days",
            "stated_days",
        )
        .withColumn("agrees", expr("actual_days = stated_days"))
    )
