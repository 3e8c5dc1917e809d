"""Revenue and demand reports built from the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    expr,
    percentile_approx,
    trunc,
    try_divide,
)

from quayside.functions.amounts import finite_or_null, finite_sum
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import exact_median
from quayside.scratch import materialize

DEPARTMENT_COUNTS_SQL = """
    SELECT department, count(*) AS n
    FROM products
    GROUP BY department
    ORDER BY n DESC, department
"""

DAILY_REVENUE_SQL = """
    SELECT date, count(*) AS orders, sum(total_amount) AS revenue
    FROM orders
    GROUP BY date
    ORDER BY date
"""

WEEKLY_DEPARTMENT_SALES_SQL = """
    SELECT trunc(o.date, 'week') AS week, p.department_id, count(*) AS item_rows, sum(i.reordered) AS reordered_rows
    FROM order_items AS i
    JOIN orders AS o USING (order_id)
    JOIN products AS p USING (product_id)
    GROUP BY ALL
    ORDER BY week, department_id
"""


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute order count and revenue per day. A single NaN amount makes that day's revenue NaN."""
    return orders.groupBy("date").agg(
        count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )


def revenue_with_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue with its 7-day moving average, month-to-date total and week-over-week ratio.

    Each daily total is exploded onto the following seven days, so days without orders count as 0 and no
    unpartitioned window is needed.
    """
    month_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    return (
        orders.groupBy("date")
        .agg(finite_sum("total_amount").alias("total"))
        .withColumn("age", expr("explode(sequence(0, 7))"))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            expr("sum(total) FILTER (WHERE age = 0) AS revenue"),
            expr("sum(total) FILTER (WHERE age < 7) / 7 AS mean_7_days"),
            expr("sum(total) FILTER (WHERE age = 7) AS week_before"),
        )
        .filter("revenue IS NOT NULL")
        .select(
            "date",
            "revenue",
            "mean_7_days",
            F.sum("revenue").over(month_window).alias("month_to_date"),
            try_divide("revenue", "week_before").alias("week_ratio"),
        )
    )


def amount_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 of each day's finite amounts, with a rank error of 1 / `accuracy`."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.filter(finite_or_null("total_amount").isNotNull())
        .groupBy("date")
        .agg(count("*").alias("orders"), quantiles.alias("quantiles"))
        .selectExpr(
            "date",
            "orders",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def demand_cube(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count items, reorders, orders and buyers by order date and department. A null in either dimension marks a total.

    A cube with two distinct counts would expand every item row twelvefold. Instead, rows are aggregated
    in stages (by order, by buyer, then by cube cell), each producing fewer rows than the last.
    """
    sums = [F.sum(name).alias(name) for name in ("item_rows", "reordered_rows")]
    per_order = (
        lookup_join(items, products.select("product_id", "department_id"), "product_id")
        .groupingSets(
            [["order_id", "department_id"], ["order_id"]], "order_id", "department_id"
        )
        .agg(
            count("*").alias("item_rows"),
            expr("count_if(reordered = 1) AS reordered_rows"),
        )
    )
    per_buyer = (
        per_order.join(orders.select("order_id", "user_id", "date"), "order_id")
        .withColumn("date", expr("explode(array(date, NULL))"))
        .groupBy("user_id", "date", "department_id")
        .agg(*sums, count("*").alias("orders"))
    )
    return per_buyer.groupBy("date", "department_id").agg(
        *sums, F.sum("orders").alias("orders"), count("*").alias("buyers")
    )


def orders_by_size(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count orders by basket size, with the exact mean and median of their finite amounts."""
    item_counts = items.groupBy("order_id").count()
    amount_counts = materialize(
        orders.join(item_counts, "order_id", "left")
        .groupBy(
            expr("coalesce(count, 0) AS basket_size"),
            finite_or_null("total_amount").alias("amount"),
        )
        .agg(count("*").alias("orders"))
    )
    medians = exact_median(
        amount_counts.filter("amount IS NOT NULL"), "basket_size", "amount", "orders"
    )
    return (
        amount_counts.groupBy("basket_size")
        .agg(
            expr("sum(orders) AS orders"),
            expr(
                "sum(amount * orders) / sum(orders) FILTER (WHERE amount IS NOT NULL) AS mean_amount"
            ),
        )
        .join(
            medians.withColumnRenamed("median", "median_amount"), "basket_size", "left"
        )
    )
